SELECT * EXCLUDE (crawl, kind) REPLACE (regexp_replace(row_key, '[\t\r\n]', ' ', 'g') AS row_key)
FROM keyed_documents WHERE crawl = 1 AND kind = 'rate'
