WITH checks AS (
    SELECT reply_id,
           [json_extract_string(entry, 'qFallbackTitle')
            FOR entry IN json_extract(document, '$.result.qProp.qHyperCubeDef.qDimensions[*]')] AS titles,
           unnest(['As At Month', 'Visa Type', 'Occupation', 'EOI Status', 'Points', 'Nominated State']) AS expected_title,
           unnest([0, 2, 4, 5, 6, 12]) AS expected_idx
    FROM ${parsed_replies}
    WHERE kind = 'cube_def' AND json_type(document, '$.result.qProp.qHyperCubeDef') <> 'NULL'
)
SELECT reply_id, expected_title, expected_idx, titles[expected_idx + 1] AS title_at_idx,
       list_position(titles, expected_title) - 1 AS found_idx,
       CASE WHEN title_at_idx = expected_title THEN 'ok' WHEN found_idx IS NOT NULL THEN 'moved' ELSE 'missing' END AS outcome
FROM checks
