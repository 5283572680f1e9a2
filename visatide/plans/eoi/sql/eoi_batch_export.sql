WITH typed AS (
    SELECT request_id, as_at_months,
           [regexp_replace(coalesce(term, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR term IN [occupation, nominated_state, visa_type, point]] AS terms
    FROM export_requests
), requests AS (
    SELECT *,
           [if(regexp_matches(term, '[*?]'), translate(term, '*?', '%_'), '%' || term || '%')
            FOR term IN [regexp_replace(lower(raw), '[!%_]', '!\0', 'g') FOR raw IN terms]] AS patterns
    FROM typed
)
SELECT request_id, as_at_month, visa_type, occupation, eoi_status, points, nominated_state,
       count(DISTINCT eoi_id) AS eoi_count
FROM requests
JOIN ${dated_records} AS records
  ON (terms[1] = '' OR lower(occupation) LIKE patterns[1] ESCAPE '!')
 AND (terms[2] = '' OR lower(nominated_state) LIKE patterns[2] ESCAPE '!')
 AND (terms[3] = '' OR lower(visa_type) LIKE patterns[3] ESCAPE '!')
 AND (terms[4] = '' OR points = terms[4])
 AND (coalesce(len(as_at_months), 0) = 0 OR list_contains(as_at_months, as_at_month))
GROUP BY ALL
