WITH dated AS ${dated_records},
members AS (
    SELECT DISTINCT nominated_state, eoi_id, period FROM dated WHERE eoi_status = 'SUBMITTED'
), earlier AS (
    SELECT nominated_state, eoi_id, (period + INTERVAL 1 MONTH)::DATE AS period FROM members
), movements AS (
    SELECT *, 'member' AS kind FROM members
    UNION ALL SELECT *, 'entry' FROM (FROM members EXCEPT FROM earlier)
    UNION ALL SELECT *, 'exit' FROM (FROM earlier EXCEPT FROM members)
)
SELECT nominated_state, period, count(*) FILTER (kind = 'member') AS pool_size,
       count(*) FILTER (kind = 'entry') AS entered, count(*) FILTER (kind = 'exit') AS exited
FROM movements
WHERE period <= (SELECT max(period) FROM dated)
GROUP BY ALL
