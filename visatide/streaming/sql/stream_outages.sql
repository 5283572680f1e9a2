WITH fetches AS (
    SELECT *, http_status IS DISTINCT FROM 200 OR html IS NULL AS failed FROM program_pages
), marked AS (
    SELECT *, count(*) FILTER (NOT failed) OVER history AS successes, lead(fetched_at) OVER history AS next_at
    FROM fetches
    WINDOW history AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT url, first(page_id ORDER BY fetched_at, page_id) AS first_page_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failure_count,
       last(next_at ORDER BY fetched_at, page_id) AS recovered_at
FROM marked
WHERE failed
GROUP BY url, successes
HAVING count(*) >= 2
