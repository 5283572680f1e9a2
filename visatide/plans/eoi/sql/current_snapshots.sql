-- The last record to arrive for each EOI and month.
SELECT *
FROM ${dated_records}
QUALIFY row_number() OVER (PARTITION BY eoi_id, as_at_month ORDER BY loaded_at DESC, record_id DESC) = 1
