SELECT kind, source_key, crawl_key, payload, ad_id, url, lane
FROM joined
WHERE ('0x' || md5('1234|' || source_key || '|' || crawl_key)[1:8])::BIGINT < 0.1 * 4294967296
