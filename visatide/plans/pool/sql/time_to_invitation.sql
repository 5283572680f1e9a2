WITH lives AS (
    SELECT first(visa_type ORDER BY period) AS visa_type, first(points ORDER BY period) AS points,
           first(eoi_status ORDER BY period) AS entry_status,
           first(eoi_status ORDER BY period) FILTER (eoi_status IN ('INVITED', 'LODGED', 'CLOSED')) AS exit_status,
           date_diff('month', min(period), coalesce(
               min(period) FILTER (eoi_status IN ('INVITED', 'LODGED', 'CLOSED')), max(period)))::INT AS months_waited
    FROM ${current_snapshots}
    GROUP BY eoi_id
), endings AS (
    SELECT visa_type, try_cast(points AS INT) AS points, months_waited, count(*) AS ended,
           count(*) FILTER (exit_status <> 'CLOSED') AS invited, count(*) FILTER (exit_status = 'CLOSED') AS closed
    FROM lives
    WHERE entry_status = 'SUBMITTED' AND regexp_full_match(points, '[0-9]{1,3}')
    GROUP BY 1, 2, 3
), risks AS (
    SELECT *, sum(ended) OVER (PARTITION BY visa_type, points ORDER BY months_waited DESC)::BIGINT AS at_risk
    FROM endings
), survival AS (
    SELECT *, product(1 - (invited + closed) / at_risk) OVER (
               PARTITION BY visa_type, points ORDER BY months_waited
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS still_waiting
    FROM risks
)
SELECT visa_type, points, months_waited, at_risk, invited, closed,
       sum(coalesce(still_waiting, 1) * invited / at_risk)
           OVER (PARTITION BY visa_type, points ORDER BY months_waited) AS chance_invited
FROM survival
