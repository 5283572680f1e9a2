WITH demand AS (
    SELECT nominated_state AS state, occupation_group, count(DISTINCT eoi_id) AS waiting
    FROM ${latest_records}
    WHERE eoi_status = 'SUBMITTED'
    GROUP BY ALL
), figures AS (
    SELECT *
    FROM employment_rows
    WHERE release_month = (SELECT max(release_month) FROM employment_rows)
      AND obs_month = release_month AND region_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY region_id, occupation_group)
), supply AS (
    SELECT state_name AS state, occupation_group, sum(employed)::BIGINT AS employed FROM figures GROUP BY ALL
)
SELECT state, occupation_group, coalesce(waiting, 0) AS waiting_eois, employed,
       1000 * waiting_eois / nullif(employed, 0) AS eois_per_thousand
FROM demand FULL JOIN supply USING (state, occupation_group)
WHERE state <> '' AND occupation_group <> ''
