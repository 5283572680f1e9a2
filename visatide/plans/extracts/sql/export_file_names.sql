WITH exports AS (
    SELECT export_id,
           if(count(DISTINCT as_at_month) > 1, 'All-Months', translate(min(as_at_month), '/\', '--')) AS months,
           coalesce(nullif(first(occupation ORDER BY fetched_at, extract_id), ''), 'All') AS asked_for,
           strftime(min(fetched_at), '%Y%m%d') AS stamp
    FROM eoi_extracts
    GROUP BY export_id
)
SELECT export_id, format('eoi_{}_{}_{}.csv', months, translate(asked_for, '/\ ', '--_'), stamp) AS file_name,
       count(*) OVER (PARTITION BY file_name) AS exports_with_name
FROM exports
