SELECT eoi_id, as_at_month, record_id, visa_type, occupation, eoi_status, points, nominated_state, loaded_at
FROM ${current_snapshots}
