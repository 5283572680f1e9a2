WITH lives AS (
    SELECT min(period) AS cohort, first(visa_type ORDER BY period) AS visa_type,
           min(period) FILTER (eoi_status = 'INVITED') AS invited, max(period) FILTER (eoi_status = 'LODGED') AS lodged
    FROM ${current_snapshots}
    GROUP BY eoi_id
)
SELECT cohort, visa_type, count(*) AS eoi_count, count(invited) AS invited_count,
       count(*) FILTER (lodged > invited) AS lodged_count,
       avg(date_diff('month', cohort, invited)) AS mean_months_to_invite
FROM lives
GROUP BY ALL
