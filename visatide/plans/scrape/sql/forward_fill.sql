WITH streams AS (
    SELECT table_id, row_idx, cleaned.cells[list_position(names, 'Visa Stream')] AS own
    FROM ${headed_rows} JOIN ${clean_text} AS cleaned USING (table_id, row_idx)
    WHERE NOT is_header AND list_contains(names, 'Visa Stream')
)
SELECT table_id, row_idx, last_value(own IGNORE NULLS) OVER (PARTITION BY table_id ORDER BY row_idx) AS visa_stream,
       own IS NULL AND visa_stream IS NOT NULL AS was_filled
FROM streams
