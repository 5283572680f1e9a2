WITH kept AS (
    SELECT *, range(greatest(len(header), max(len(cells)) OVER (PARTITION BY table_id))) AS places
    FROM ${headed_rows}
    WHERE NOT is_header AND has_content
)
SELECT table_id, row_idx, [coalesce(header[i + 1], 'col_' || i) FOR i IN places] AS column_names,
       [cells[i + 1] FOR i IN places] AS cells
FROM kept
