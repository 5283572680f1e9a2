WITH cells AS (
    SELECT *, to_json([visa_type, occupation, eoi_status, points, nominated_state]) AS cell
    FROM ${accepted_lines}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY extract_id, cell)
), pairs AS (
    SELECT extract_id AS new_id,
           lag(extract_id) OVER (PARTITION BY export_id, asked_month ORDER BY fetched_at, extract_id) AS old_id
    FROM (SELECT DISTINCT export_id, asked_month, fetched_at, extract_id FROM cells)
    QUALIFY old_id IS NOT NULL
), was AS (
    FROM pairs JOIN cells ON extract_id = old_id
), now AS (
    FROM pairs JOIN cells ON extract_id = new_id
)
SELECT new_id AS extract_id, old_id AS previous_extract_id, cell ->> 0 AS visa_type, cell ->> 1 AS occupation,
       cell ->> 2 AS eoi_status, cell ->> 3 AS points, cell ->> 4 AS nominated_state,
       CASE WHEN was.line_no IS NULL THEN 'added' WHEN now.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       was.eoi_count AS old_count, now.eoi_count AS new_count
FROM was FULL JOIN now USING (new_id, old_id, cell)
WHERE was.eoi_count IS DISTINCT FROM now.eoi_count OR was.suppressed IS DISTINCT FROM now.suppressed
