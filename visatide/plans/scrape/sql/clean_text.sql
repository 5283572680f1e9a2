WITH cleaned AS (
    SELECT table_id, row_idx, cells AS raw,
           [nullif(regexp_replace(replace(replace(cell, chr(8203), ''), chr(160), ' '),
                                  '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') FOR cell IN cells] AS clean
    FROM scraped_rows
)
SELECT table_id, row_idx, clean AS cells,
       coalesce(len(list_filter(raw, lambda cell, i: cell IS DISTINCT FROM clean[i])), 0)::INT AS changed_cells
FROM cleaned
