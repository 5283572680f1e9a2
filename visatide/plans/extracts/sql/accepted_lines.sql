-- The data lines that pass all checks, with the download that they came in.
WITH lines AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT DISTINCT extract_id, export_id, as_at_month AS asked_month, fetched_at,
                 regexp_split_to_array(regexp_replace(payload, '^\x{FEFF}', ''), '\r?\n') AS texts
          FROM eoi_extracts WHERE http_status = 200)
), records AS (
    SELECT *, [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field)
               FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*")?[^,]*)', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(',' || line, '(,("([^"]|"")*")?([^",][^,]*)?)*')
), headers AS (
    SELECT extract_id, fields AS titles
    FROM records
    WHERE line_no = 1 AND list_sort(fields)
        = ['As At Month', 'Count EOIs', 'EOI Status', 'Nominated State', 'Occupation', 'Points', 'Visa Type']
), named AS (
    SELECT *, [fields[list_position(titles, title)] FOR title IN
               ['As At Month', 'Visa Type', 'Occupation', 'EOI Status', 'Points', 'Nominated State', 'Count EOIs']] AS v
    FROM records JOIN headers USING (extract_id)
    WHERE line_no > 1 AND len(fields) = 7
)
SELECT export_id, asked_month, fetched_at, extract_id, line_no, v[1] AS as_at_month, nullif(v[2], '') AS visa_type,
       nullif(v[3], '') AS occupation, nullif(v[4], '') AS eoi_status, nullif(v[5], '') AS points,
       nullif(v[6], '') AS nominated_state,
       try_cast(regexp_extract(replace(v[7], ',', ''), '^[0-9]{1,9}$') AS BIGINT) AS eoi_count,
       v[7] = '<20' AS suppressed
FROM named
WHERE regexp_full_match(v[1], '(0[1-9]|1[0-2])/[0-9]{4}')
