WITH cells AS (
    SELECT reply_id, unnest(matrix) -> 0 AS cell, generate_subscripts(matrix, 1)::INT - 1 AS row_idx
    FROM (SELECT reply_id, document -> '$.result.qLayout.qListObject.qDataPages[0].qMatrix[*]' AS matrix
          FROM ${parsed_replies} WHERE kind = 'month_list')
)
SELECT reply_id, cell ->> 'qText' AS value_text, try_cast(cell ->> 'qElemNumber' AS INT) AS elem_number, row_idx
FROM cells
WHERE value_text IS NOT NULL AND elem_number IS NOT NULL
QUALIFY row_idx = max(row_idx) OVER (PARTITION BY reply_id, value_text)
