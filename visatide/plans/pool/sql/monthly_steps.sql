-- Each current snapshot with the status of the same EOI one calendar month later.
WITH snapshots AS ${current_snapshots}
SELECT earlier.*, later.period AS next_period, later.eoi_status AS next_status
FROM snapshots AS earlier
JOIN snapshots AS later ON later.eoi_id = earlier.eoi_id AND later.period = earlier.period + INTERVAL 1 MONTH
