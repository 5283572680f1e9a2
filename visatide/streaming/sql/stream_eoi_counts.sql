SELECT as_at_month, visa_type, eoi_status, count(*) AS eoi_count FROM ${current_snapshots} GROUP BY ALL
