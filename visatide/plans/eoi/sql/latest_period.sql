SELECT as_at_month, visa_type, occupation, eoi_status, points, nominated_state, count(DISTINCT eoi_id) AS eoi_count
FROM ${latest_records}
GROUP BY ALL
