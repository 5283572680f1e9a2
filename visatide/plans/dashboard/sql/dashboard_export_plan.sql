WITH newest AS (
    SELECT *
    FROM ${parsed_replies}
    WHERE json_type(document, '$.result') <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY session_id, kind ORDER BY received_at DESC, reply_id DESC) = 1
), fields AS (
    SELECT session_id, document ->> '$.result.qFieldList.qItems[*].qName' AS names FROM newest WHERE kind = 'field_list'
), objects AS (
    SELECT session_id,
           coalesce(first(object_id ORDER BY idx)
                        FILTER (object_type ILIKE '%table%' OR title ILIKE '%table%' OR title ILIKE '%result%'),
                    first(object_id ORDER BY idx)) AS object_id
    FROM newest JOIN ${object_catalog} USING (reply_id)
    GROUP BY session_id
), links AS (
    SELECT session_id, nullif(document ->> '$.result.qUrl', '') AS link FROM newest WHERE kind = 'export_link'
)
SELECT session_id,
       [name FOR name IN names IF name ILIKE '%occupation%'][1] AS occupation_field,
       [name FOR name IN names IF name ILIKE '%point%' OR name ILIKE '%partner skills score%'][1] AS point_field,
       [name FOR name IN names IF name ILIKE '%state%'][1] AS state_field,
       [name FOR name IN names IF name ILIKE '%visa%' OR name ILIKE '%subclass%'][1] AS visa_field,
       object_id,
       if(link LIKE '/%', 'https://reports.example' || link, link) AS download_url
FROM (SELECT DISTINCT session_id FROM engine_replies)
LEFT JOIN fields USING (session_id) LEFT JOIN objects USING (session_id) LEFT JOIN links USING (session_id)
