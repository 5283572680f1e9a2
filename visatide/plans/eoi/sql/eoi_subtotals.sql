SELECT as_at_month,
       if(grouping(occupation) = 0, 'Y', 'N') || if(grouping(points) = 0, 'Y', 'N')
           || if(grouping(nominated_state) = 0, 'Y', 'N') AS shown,
       occupation, points, nominated_state, count(DISTINCT eoi_id) AS eoi_count
FROM ${dated_records}
GROUP BY as_at_month, CUBE (occupation, points, nominated_state)
