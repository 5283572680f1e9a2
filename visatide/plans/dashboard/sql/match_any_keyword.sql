WITH variables AS (
    SELECT reply_id, generate_subscripts(items, 1)::INT - 1 AS idx, unnest(items) ->> 'qName' AS variable_name
    FROM (SELECT reply_id, document -> '$.result.qLayout.qVariableList.qItems[*]' AS items
          FROM ${parsed_replies} WHERE kind = 'variable_list')
)
SELECT * FROM variables WHERE regexp_matches(lower(variable_name), 'occ|point|state|show|tog')
