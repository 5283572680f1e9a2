WITH cleaned AS (
    SELECT DISTINCT record_id, eoi_id,
           nullif(regexp_replace(COLUMNS('^(as_at_month|visa_type|occupation|eoi_status|points|nominated_state)$'),
                                 '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM eoi_records
), typed AS (
    SELECT *,
           if(regexp_full_match(as_at_month, '(0[1-9]|1[0-2])/[0-9]{4}'), try_strptime(as_at_month, '%m/%Y'), NULL) AS day,
           if(regexp_full_match(points, '[0-9]{1,3}'), try_cast(points AS INT), NULL) AS score
    FROM cleaned
)
SELECT record_id, eoi_id, day::DATE AS period, visa_type, occupation, eoi_status, score AS points, nominated_state,
       CASE WHEN day IS NULL THEN 'bad_month'
            WHEN typed.points IS NOT NULL AND score IS NULL THEN 'bad_points' END AS reject_reason
FROM typed
