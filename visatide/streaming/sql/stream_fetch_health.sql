SELECT source, fetched_at::DATE AS fetch_day, count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures, count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status IN (403, 429)) AS blocked, failures / fetches AS failure_rate
FROM ${all_fetches}
GROUP BY source, fetch_day
