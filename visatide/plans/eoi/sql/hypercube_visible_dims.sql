SELECT as_at_month, visa_type, eoi_status, occupation, nominated_state, count(DISTINCT eoi_id) AS eoi_count
FROM eoi_records
GROUP BY ALL
