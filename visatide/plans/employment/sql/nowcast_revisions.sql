SELECT region_id, occupation_group, obs_month, release_month, lag(release_month) OVER figure AS previous_release,
       lag(employed) OVER figure AS previous_employed, employed, employed - lag(employed) OVER figure AS revision
FROM ${stated_figures}
WINDOW figure AS (PARTITION BY region_id, occupation_group, obs_month ORDER BY release_month)
QUALIFY revision <> 0
