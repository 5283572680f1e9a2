SELECT eoi_id, period, visa_type, occupation, points,
       rank() OVER (PARTITION BY period, visa_type, occupation ORDER BY points DESC) - 1 AS ahead,
       count(*) OVER (PARTITION BY period, visa_type, occupation, points) - 1 AS tied,
       count(*) OVER (PARTITION BY period, visa_type, occupation) AS queue_size
FROM ${scored_snapshots}
WHERE eoi_status = 'SUBMITTED'
