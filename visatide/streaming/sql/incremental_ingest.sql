SELECT as_at_month, count(DISTINCT extract_id) AS extract_count, count(*) AS line_count,
       count(*) FILTER (suppressed) AS suppressed_lines, coalesce(sum(eoi_count), 0)::BIGINT AS known_total
FROM ${accepted_lines}
GROUP BY as_at_month
