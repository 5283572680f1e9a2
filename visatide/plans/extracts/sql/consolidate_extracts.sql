WITH newest AS (
    SELECT *
    FROM ${accepted_lines}
    QUALIFY rank() OVER (PARTITION BY export_id, asked_month ORDER BY fetched_at DESC, extract_id DESC) = 1
), stated AS (
    SELECT *
    FROM newest
    QUALIFY line_no = max(line_no) OVER (
        PARTITION BY extract_id, as_at_month, visa_type, occupation, eoi_status, points, nominated_state)
)
SELECT as_at_month, visa_type, occupation, eoi_status, points, nominated_state, extract_id, eoi_count, suppressed,
       count(DISTINCT export_id) OVER cell AS export_count,
       count(DISTINCT concat(eoi_count, suppressed)) OVER cell > 1 AS disputed
FROM stated
WINDOW cell AS (PARTITION BY as_at_month, visa_type, occupation, eoi_status, points, nominated_state)
QUALIFY row_number() OVER (cell ORDER BY fetched_at DESC, extract_id DESC) = 1
