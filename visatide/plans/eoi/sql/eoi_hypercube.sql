SELECT as_at_month, visa_type, occupation, eoi_status, points, nominated_state,
       count(*) AS row_count, count(DISTINCT eoi_id) AS eoi_count
FROM eoi_records
GROUP BY ALL
