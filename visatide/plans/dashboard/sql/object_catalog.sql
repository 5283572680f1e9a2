WITH objects AS (
    SELECT reply_id, generate_subscripts(items, 1)::INT - 1 AS idx, unnest(items) AS item
    FROM (SELECT reply_id, document -> '$.result.qAppObjectList.qItems[*]' AS items
          FROM ${parsed_replies} WHERE kind = 'object_list')
)
SELECT reply_id, idx, item ->> '$.qInfo.qId' AS object_id, coalesce(item ->> '$.qMeta.title', '') AS title,
       coalesce(item ->> '$.qData.visualization', '') AS object_type
FROM objects
