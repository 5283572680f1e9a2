WITH islands AS (
    SELECT *, year(period) * 12 + month(period)
              - row_number() OVER (PARTITION BY eoi_id, eoi_status, points, nominated_state ORDER BY period) AS island
    FROM ${current_snapshots}
), spans AS (
    SELECT eoi_id, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS month_count,
           eoi_status, points, nominated_state
    FROM islands
    GROUP BY eoi_id, eoi_status, points, nominated_state, island
)
SELECT *, last_period = max(last_period) OVER (PARTITION BY eoi_id) AS is_latest
FROM spans
