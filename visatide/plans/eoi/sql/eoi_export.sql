SELECT as_at_month, visa_type, occupation, nullif(eoi_status, '') AS eoi_status, points, nominated_state,
       count(DISTINCT eoi_id) AS eoi_count
FROM ${dated_records}
WHERE contains(lower(occupation), 'data analyst') AND points = '75'
  AND contains(lower(nominated_state), 'vic') AND contains(lower(visa_type), 'subclass 190')
GROUP BY ALL
