SELECT period, visa_type,
       count(*) FILTER (upper(eoi_status) = 'SUBMITTED') AS submitted,
       count(*) FILTER (upper(eoi_status) = 'INVITED') AS invited,
       count(*) FILTER (upper(eoi_status) = 'LODGED') AS lodged,
       count(*) FILTER (upper(eoi_status) = 'HOLD') AS on_hold,
       count(*) FILTER (upper(eoi_status) = 'CLOSED') AS closed,
       count(*) FILTER (upper(coalesce(eoi_status, '')) NOT IN ('SUBMITTED', 'INVITED', 'LODGED', 'HOLD', 'CLOSED')) AS other,
       count(*) AS total
FROM ${current_snapshots}
GROUP BY period, visa_type
