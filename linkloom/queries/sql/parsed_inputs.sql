-- The parsed inputs and the joined rows, on which the other statements build.
WITH shifted_lines AS (
    SELECT *, (kind IN ('rate', 'email'))::INT AS shift, row_number() OVER () AS line_id
    FROM extraction_lines
), line_fields AS (
    -- Extraction lines under their own shift and under the other one, and marker lines.
    SELECT *, string_split(coalesce(line, ''), chr(9))[shift + 1:] AS fields
    FROM (
        SELECT *, 'usual' AS reading FROM shifted_lines
        UNION ALL BY NAME
        SELECT * REPLACE (1 - shift AS shift), 'other' AS reading FROM shifted_lines
        UNION ALL BY NAME
        SELECT *, 0 AS shift, 'marker' AS reading FROM marker_lines
    )
), line_parts AS (
    SELECT *,
        CASE
            WHEN reading != 'marker' AND len(fields) = 1 THEN 'no_payload'
            WHEN len(fields) != if(reading = 'marker', 1, 2) THEN 'field_count'
            WHEN len(string_split(fields[1], ':')) != 2 THEN 'key_parts'
        END AS reason,
        split_part(fields[1], ':', 1) AS source_name,
        split_part(fields[1], ':', 2) AS written_id,
        regexp_full_match(written_id, '[[:space:]]*[+-]?[0-9]+[[:space:]]*') AS id_is_integer,
        ltrim(regexp_extract(written_id, '[0-9]+'), '0') AS digits,
        CASE
            WHEN NOT id_is_integer THEN written_id
            WHEN digits = '' THEN '0'
            WHEN contains(written_id, '-') THEN '-' || digits
            ELSE digits
        END AS crawl_id,
        fields[2] AS payload,
        string_split(fields[2], ',') AS payload_values
    FROM line_fields
), keyed_lines AS (
    SELECT *,
        coalesce('n:' || source_id, 's:unknownsourcename_' || source_name) AS source_key,
        if(id_is_integer, 'n:', 's:') || crawl_id AS crawl_key,
        source_name || ':' || crawl_id AS page
    FROM line_parts LEFT JOIN source_registry USING (source_name)
), checked_lines AS (
    SELECT * FROM keyed_lines WHERE reading = 'usual'
), extractions AS (
    SELECT * FROM checked_lines WHERE reason IS NULL
), markers AS (
    SELECT * FROM keyed_lines WHERE reading = 'marker' AND reason IS NULL
), crawl_fields AS (
    SELECT *, string_split(line, chr(9)) AS fields
    FROM (
        SELECT 1 AS crawl, coalesce(line, '') AS line, crawled_at, delivered_on FROM crawl_lines
        UNION ALL
        SELECT 2, concat(url_key, chr(9), doc), crawled_at, delivered_on FROM recrawl_pairs
    )
), crawl_documents AS (
    -- DuckDB also accepts NaN, Infinity and trailing commas, so look for those outside strings.
    SELECT *, CASE WHEN json_valid(fields[2]) AND NOT regexp_matches(
        regexp_replace(fields[2], '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN fields[2] END AS document
    FROM crawl_fields
), crawl_sources AS (
    -- Of members with one name the last counts, so they are searched from the end.
    SELECT *,
        json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), '_source')]
            AS source
    FROM crawl_documents
), crawl_members AS (
    SELECT *,
        [json_extract(source, '$.*')[-list_position(list_reverse(json_keys(source)), name)]
            FOR name IN ['sources_id', 'incoming_id', 'id', 'url']] AS members,
        [CASE
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(member))
        END FOR member IN members] AS types,
        [if(json_type(member) = 'DOUBLE', regexp_replace(member, '\.0$', ''), member ->> '$')
            FOR member IN members] AS texts
    FROM crawl_sources
), crawl_values AS (
    SELECT *,
        [CASE
            WHEN types[i] = 'string' THEN 's:' || texts[i]
            WHEN regexp_full_match(texts[i], '-?[0-9]+') THEN 'n:' || texts[i]
        END FOR i IN [1, 2]] AS halves,
        [if(types[i] = 'string', texts[i] != '', texts[i] NOT IN ('0', 'false', '[]', '{}'))
            FOR i IN [1, 2, 3, 4]] AS truthy
    FROM crawl_members
), checked_crawl AS (
    SELECT crawl, line, crawled_at, delivered_on, fields[1] AS line_url,
        CASE
            WHEN len(fields) != 2 THEN 'field_count'
            WHEN document IS NULL THEN 'bad_json'
            WHEN list_count(types[1:3]) < 3 THEN 'missing_field'
            WHEN list_has_any(types[1:2], ['array', 'object']) THEN 'bad_key_type'
        END AS reason,
        halves[1] AS source_key, halves[2] AS crawl_key,
        if(truthy[3], texts[3], NULL) AS ad_id, if(truthy[3], types[3], NULL) AS ad_id_type,
        if(truthy[4], texts[4], NULL) AS url, if(truthy[4], types[4], NULL) AS url_type
    FROM crawl_values
), all_records AS (
    SELECT * FROM checked_crawl WHERE reason IS NULL
), records AS (
    SELECT * FROM all_records WHERE crawl = 1
), joined_per_crawl AS (
    SELECT e.*, r.ad_id, r.ad_id_type, r.url, r.url_type, r.crawl IS NOT NULL AS matched,
        coalesce(r.url, 'noUrlAvailable') AS row_key,
        if(r.ad_id IS NULL, 'fail', 'success') AS lane
    FROM (SELECT *, unnest([1, 2]) AS crawl FROM extractions) e
    LEFT JOIN all_records r USING (crawl, source_key, crawl_key)
), joined AS (
    SELECT * FROM joined_per_crawl WHERE crawl = 1
), judged_extractions AS (
    SELECT *, line_id IN (SELECT line_id FROM joined WHERE lane = 'success') AS is_linked
    FROM extractions
), ad_extractions AS (
    SELECT DISTINCT ad_id, line_id, kind, payload, extracted_at FROM joined WHERE lane = 'success'
), mentions AS (
    SELECT *,
        translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM (SELECT *, unnest(payload_values) AS value FROM extractions)
    WHERE kind IN ('phone', 'email') AND contact != ''
), price_parts AS (
    SELECT *, regexp_extract(
        payload, '^([0-9]{1,6}),([0-9]{1,4}) (MIN|HOUR)S?$', ['amount', 'units', 'unit']
    ) AS price
    FROM judged_extractions WHERE kind = 'rate'
), prices AS (
    SELECT *,
        try_cast(price.amount AS INT) AS amount,
        try_cast(price.units AS INT) * if(price.unit = 'HOUR', 60, 1) AS minutes,
        amount * 60 / nullif(minutes, 0) AS hourly
    FROM price_parts WHERE minutes > 0
), document_parts AS (
    SELECT *,
        source_key[3:] AS doc_source_id,
        if(source_id IS NULL, 'unknownsourceid_' || source_key[3:], source_name) AS doc_source_name,
        if(crawl_key IN ('n:0', 's:'), NULL, crawl_id) AS doc_crawl_id,
        list_filter([
            {name: 'sourceId', text: doc_source_id, type: if(source_id IS NULL, 'string', 'number')},
            {name: 'sourceName', text: doc_source_name, type: 'string'},
            {name: 'crawlId', text: doc_crawl_id, type: if(id_is_integer, 'number', 'string')},
            {name: 'adId', text: ad_id, type: ad_id_type},
            {name: 'url', text: url, type: url_type}
        ] || [
            {name: 'extraction' || i, text: value, type: 'string'} FOR value, i IN payload_values
        ], lambda member: member.text != '') AS members
    FROM joined_per_crawl
), keyed_documents AS (
    SELECT crawl, kind, lane, row_key,
        '{' || array_to_string([
            '"' || m.name || '":' || if(m.type = 'string', to_json(m.text)::VARCHAR, m.text)
            FOR m IN members
        ], ',') || '}' AS doc,
        doc_source_id, doc_source_name, doc_crawl_id, ad_id AS doc_ad_id, url AS doc_url,
        [i || '=' || payload_values[i]
            FOR i IN generate_series(1, len(payload_values)) IF payload_values[i] != '']
            AS doc_values
    FROM document_parts
)
