SELECT region_id, occupation_group, obs_month, state_name, employed, release_month,
       min(release_month) OVER figure AS first_release
FROM ${stated_figures}
WINDOW figure AS (PARTITION BY region_id, occupation_group, obs_month)
QUALIFY release_month = max(release_month) OVER figure
