WITH lists AS (
    SELECT reply_id, unnest(['dimension', 'measure']) AS role,
           unnest([json_extract(document, '$.result.qProp.qHyperCubeDef.qDimensions[*]'),
                   json_extract(document, '$.result.qProp.qHyperCubeDef.qMeasures[*]')]) AS items
    FROM ${parsed_replies}
    WHERE kind = 'cube_def'
), entries AS (
    SELECT reply_id, role, generate_subscripts(items, 1)::INT - 1 AS idx, unnest(items) AS entry FROM lists
)
SELECT reply_id, role, idx,
       if(role = 'dimension',
          coalesce(entry ->> '$.qDef.qFieldLabels[0]', entry ->> '$.qDef.qFieldDefs[0]', 'Unknown'),
          coalesce(entry ->> '$.qDef.qLabel', '')) AS title,
       entry ->> '$.qFallbackTitle' AS fallback_title, entry ->> '$.qCalcCondition.qCond.qv' AS calc_condition
FROM entries
