SELECT occupation, points, nominated_state, count(*) AS approx_rows
FROM eoi_records
GROUP BY occupation, points, nominated_state
HAVING count(*) > 0.001 * (SELECT count(*) FROM eoi_records)
