WITH kept AS (
    SELECT *, [i FOR i IN range(1, len(names) + 1) IF list_position(names, names[i]) = i AND names[i] NOT LIKE '%.1'] AS places
    FROM ${headed_rows}
    WHERE NOT is_header AND header IS NOT NULL
)
SELECT table_id, row_idx, [names[i] FOR i IN places] AS column_names, [cells[i] FOR i IN places] AS cells
FROM kept
