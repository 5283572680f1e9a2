WITH downloads AS (
    SELECT export_id, extract_id, row_number() OVER (PARTITION BY export_id ORDER BY fetched_at, extract_id) AS turn,
           regexp_split_to_array(regexp_replace(payload, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS texts
    FROM (SELECT DISTINCT * FROM eoi_extracts WHERE http_status = 200 AND payload <> '')
), lines AS (
    SELECT export_id, extract_id, turn, unnest(texts) AS line, generate_subscripts(texts, 1) AS place FROM downloads
)
SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY turn, place) AS line_no, extract_id, line
FROM lines
WHERE turn = 1 OR place > 1
