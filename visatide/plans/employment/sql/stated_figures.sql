-- What each release says about each figure: its last row with a complete key.
SELECT *
FROM employment_rows
WHERE region_id IS NOT NULL AND occupation_group IS NOT NULL AND obs_month IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY region_id, occupation_group, obs_month, release_month)
