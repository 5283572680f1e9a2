WITH sizes AS (
    SELECT *, CASE WHEN document IS NULL THEN 'unreadable' WHEN json_exists(document, '$.error') THEN 'error' END AS failure,
           coalesce(try_cast(document ->> '$.result.qLayout.qHyperCube.qSize.qcx' AS INT), 0) AS width,
           coalesce(try_cast(document ->> '$.result.qLayout.qHyperCube.qSize.qcy' AS BIGINT), 0) AS height
    FROM ${parsed_replies}
    WHERE kind = 'cube_size'
)
SELECT reply_id, session_id, if(failure IS NULL, width, NULL) AS column_count, if(failure IS NULL, height, NULL) AS row_count,
       coalesce(failure, CASE WHEN width = 0 AND height = 0 THEN 'disabled' WHEN height = 0 THEN 'empty' ELSE 'ready' END)
           AS outcome,
       document ->> '$.error.message' AS error_message
FROM sizes
