WITH names AS (
    SELECT source_name, source_id, count(page) AS extractions, count(DISTINCT page) AS page_count,
        regexp_extract_all(translate(
            trim(source_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '.') AS letters
    FROM extractions FULL JOIN source_registry USING (source_name, source_id)
    GROUP BY source_name, source_id
), distances AS (
    -- DuckDB's levenshtein counts bytes, so each code point of a pair is first given one byte.
    SELECT u.source_name, r.source_name AS suggestion, r.source_id, levenshtein(
        array_to_string([chr(list_position(u.letters || r.letters, c)) FOR c IN u.letters], ''),
        array_to_string([chr(list_position(u.letters || r.letters, c)) FOR c IN r.letters], '')
    )::INT AS distance
    FROM names u JOIN names r ON abs(len(u.letters) - len(r.letters)) <= 2
    WHERE u.source_id IS NULL AND r.source_id IS NOT NULL
), nearest AS (
    SELECT DISTINCT ON (source_name) source_name, suggestion, distance
    FROM distances WHERE distance <= 2 ORDER BY source_name, distance, source_id
)
SELECT source_name, extractions, page_count, suggestion, distance
FROM names LEFT JOIN nearest USING (source_name) WHERE source_id IS NULL
