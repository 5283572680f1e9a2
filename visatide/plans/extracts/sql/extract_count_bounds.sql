WITH newest AS (
    SELECT *
    FROM ${accepted_lines}
    QUALIFY rank() OVER (PARTITION BY export_id, asked_month ORDER BY fetched_at DESC, extract_id DESC) = 1
)
SELECT export_id, asked_month AS as_at_month, eoi_status, count(*) AS line_count,
       count(*) FILTER (suppressed) AS suppressed_lines,
       sum(if(suppressed, 1, coalesce(eoi_count, 0)))::BIGINT AS low_total,
       sum(if(suppressed, 19, coalesce(eoi_count, 0)))::BIGINT AS high_total
FROM newest
GROUP BY export_id, asked_month, eoi_status
