WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY release_month) > 100 AS is_split FROM employment_rows
), kept AS (
    SELECT release_month, if(is_split, state_name, NULL) AS state, row_id
    FROM sized
    WHERE NOT is_split OR state_name IS NOT NULL
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY release_month, state ORDER BY row_id) - 1) // 100 + 1 AS part_no,
           count(*) OVER (PARTITION BY release_month, state) AS state_rows
    FROM kept
)
SELECT release_month, state AS state_name, part_no,
       concat_ws('_', strftime(release_month, '%Y-%m_nero'), state, if(state_rows > 100, 'part' || part_no, NULL)) AS part_name,
       count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM numbered
GROUP BY ALL
