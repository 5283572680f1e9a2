WITH cells AS (
    SELECT as_at_month, count(DISTINCT eoi_id) AS eois, max(loaded_at) AS last_loaded
    FROM ${dated_records}
    GROUP BY as_at_month, visa_type, occupation, eoi_status, points, nominated_state
)
SELECT as_at_month, count(*) AS cube_rows, sum(eois)::BIGINT AS eoi_total,
       max(last_loaded) >= TIMESTAMP '2026-01-01' AS refreshed
FROM cells
GROUP BY as_at_month
