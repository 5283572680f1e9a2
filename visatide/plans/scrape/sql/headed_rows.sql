-- Every scraped row with its table's last header row, as written and with cleaned names.
WITH listed AS (
    SELECT * REPLACE (coalesce(cells, []) AS cells) FROM scraped_rows
), headers AS (
    SELECT table_id, arg_max(cells, row_idx) AS header FROM listed WHERE is_header GROUP BY table_id
)
SELECT *, len([cell FOR cell IN cells IF regexp_matches(cell, '[^\s\v\x85\pZ]')]) > 0 AS has_content,
       [regexp_replace(replace(replace(coalesce(cell, ''), chr(8203), ''), chr(160), ' '),
                       '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR cell IN header] AS names
FROM listed LEFT JOIN headers USING (table_id)
