WITH RECURSIVE pairs AS (
    SELECT occupation_group, eoi_status, next_status
    FROM ${monthly_steps}
    WHERE occupation_group <> ''
      AND eoi_status IN ('SUBMITTED', 'INVITED', 'HOLD', 'LODGED', 'CLOSED')
      AND next_status IN ('SUBMITTED', 'INVITED', 'HOLD', 'LODGED', 'CLOSED')
), states AS (
    SELECT occupation_group, unnest(['SUBMITTED', 'INVITED', 'HOLD', 'LODGED', 'CLOSED']) AS eoi_status
    FROM (SELECT DISTINCT occupation_group FROM pairs)
), seen AS (
    SELECT occupation_group, eoi_status, next_status,
           count(*) / sum(count(*)) OVER (PARTITION BY occupation_group, eoi_status) AS chance
    FROM pairs
    WHERE eoi_status NOT IN ('LODGED', 'CLOSED')
    GROUP BY occupation_group, eoi_status, next_status
), walk(occupation_group, months_ahead, eoi_status, probability) AS (
    SELECT DISTINCT occupation_group, 0, 'SUBMITTED', 1::DOUBLE FROM pairs
    UNION ALL
    SELECT occupation_group, months_ahead + 1, coalesce(next_status, eoi_status), sum(probability * coalesce(chance, 1))
    FROM walk LEFT JOIN seen USING (occupation_group, eoi_status)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT occupation_group, months_ahead, eoi_status, coalesce(probability, 0) AS probability
FROM (SELECT *, unnest(range(1, 13))::INT AS months_ahead FROM states)
LEFT JOIN walk USING (occupation_group, months_ahead, eoi_status)
