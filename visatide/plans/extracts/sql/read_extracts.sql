SELECT * EXCLUDE (export_id, asked_month, fetched_at) FROM ${accepted_lines}
