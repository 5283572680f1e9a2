WITH moves AS (
    SELECT next_period, eoi_status AS from_status, next_status AS to_status, count(*) AS eoi_count
    FROM ${monthly_steps}
    GROUP BY ALL
)
SELECT next_period AS period, from_status, to_status, eoi_count,
       eoi_count / sum(eoi_count) OVER (PARTITION BY next_period, from_status) AS share
FROM moves
