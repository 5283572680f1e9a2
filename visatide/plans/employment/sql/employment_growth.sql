WITH totals AS (
    SELECT state_name, occupation_group, obs_month, sum(employed)::BIGINT AS employed, count(*) AS region_count
    FROM ${stated_figures}
    WHERE release_month = (SELECT max(release_month) FROM employment_rows)
      AND state_name IS NOT NULL AND employed IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.employed AS employed_year_ago,
       (later.employed - earlier.employed) / nullif(earlier.employed, 0) AS growth
FROM totals AS later
LEFT JOIN totals AS earlier
  ON earlier.state_name = later.state_name AND earlier.occupation_group = later.occupation_group
 AND earlier.obs_month = later.obs_month - INTERVAL 12 MONTH
