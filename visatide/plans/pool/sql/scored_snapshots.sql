-- The current snapshots whose points are a plain number.
SELECT * REPLACE (try_cast(points AS INT) AS points)
FROM ${current_snapshots}
WHERE regexp_full_match(points, '[0-9]{1,3}')
