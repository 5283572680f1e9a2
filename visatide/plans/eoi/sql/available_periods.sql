SELECT row_number() OVER (ORDER BY period DESC)::INT AS month_rank, as_at_month, period
FROM (SELECT DISTINCT as_at_month, period FROM ${dated_records})
QUALIFY month_rank <= 100
