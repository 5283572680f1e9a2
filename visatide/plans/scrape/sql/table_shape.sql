WITH measured AS (
    SELECT *, coalesce(max(len(cells)) FILTER (is_header OR has_content) OVER (PARTITION BY table_id), 0)::INT AS width
    FROM ${headed_rows}
)
SELECT table_id, count(*) FILTER (is_header) AS header_rows, count(*) FILTER (NOT is_header AND has_content) AS data_rows,
       count(*) FILTER (NOT is_header AND NOT has_content) AS blank_rows, width AS column_count,
       count(*) FILTER (NOT is_header AND has_content AND len(cells) < width) AS short_rows
FROM measured
GROUP BY table_id, width
