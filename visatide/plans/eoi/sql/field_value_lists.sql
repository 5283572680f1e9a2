WITH pairs AS (
    SELECT if(contains(lower(occupation), 'analyst') AND contains(lower(visa_type), 'subclass 190'), eoi_id, NULL) AS id,
           unnest(['visa_type', 'occupation', 'eoi_status', 'points', 'nominated_state']) AS field_name,
           unnest([visa_type, occupation, eoi_status, points, nominated_state]) AS field_value
    FROM eoi_records
)
SELECT field_name, field_value, count(DISTINCT id) AS eoi_count,
       CASE WHEN field_name = 'occupation' AND contains(lower(field_value), 'analyst') THEN 'selected'
            WHEN field_name = 'visa_type' AND contains(lower(field_value), 'subclass 190') THEN 'selected'
            WHEN count(id) > 0 THEN 'possible'
            ELSE 'excluded' END AS selection_state
FROM pairs
WHERE field_value IS NOT NULL
GROUP BY field_name, field_value
