SELECT period, visa_type, occupation_group, count(*) AS invited_count,
       min(points) AS min_points, median(points) AS median_points, max(points) AS max_points
FROM ${scored_snapshots}
WHERE eoi_status = 'INVITED'
GROUP BY ALL
