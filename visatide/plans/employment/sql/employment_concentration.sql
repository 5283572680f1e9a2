SELECT region_id, occupation_group, obs_month, state_name, employed,
       sum(employed) OVER (PARTITION BY obs_month, region_id)::BIGINT AS region_total,
       sum(employed) OVER (PARTITION BY obs_month, occupation_group)::BIGINT AS group_total,
       sum(employed) OVER (PARTITION BY obs_month)::BIGINT AS month_total,
       (employed / nullif(region_total, 0)) / (nullif(group_total, 0) / nullif(month_total, 0)) AS location_quotient
FROM ${stated_figures}
WHERE release_month = (SELECT max(release_month) FROM employment_rows) AND employed IS NOT NULL
