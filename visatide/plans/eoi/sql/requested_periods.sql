WITH on_hand AS (
    SELECT DISTINCT as_at_month FROM ${dated_records}
), asked AS (
    SELECT request_id,
           unnest(if(coalesce(len(as_at_months), 0) = 0, (SELECT list(as_at_month) FROM on_hand), as_at_months)) AS month
    FROM export_requests
)
SELECT DISTINCT request_id, month AS as_at_month, month IN (SELECT as_at_month FROM on_hand) AS found
FROM asked
WHERE month IS NOT NULL
