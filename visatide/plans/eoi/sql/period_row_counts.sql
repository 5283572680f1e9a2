SELECT as_at_month,
       count(DISTINCT [visa_type, occupation, eoi_status, points, nominated_state])
           FILTER (contains(lower(occupation), 'engineer') AND contains(lower(visa_type), 'subclass 491')) AS cube_rows,
       cube_rows = 0 AS skipped
FROM ${dated_records}
GROUP BY as_at_month
