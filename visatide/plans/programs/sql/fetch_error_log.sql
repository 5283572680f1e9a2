SELECT source, fetch_id, url, fetched_at,
       CASE WHEN source <> 'release' OR http_status IS NULL THEN 'ERROR' WHEN http_status = 404 THEN 'DEBUG'
            ELSE 'WARNING' END AS severity,
       regexp_replace(coalesce(error, 'HTTP ' || http_status), '[^\x00-\x7F]',
                      CASE source WHEN 'release' THEN '' WHEN 'quota' THEN '?' ELSE '\0' END, 'g') AS message
FROM ${all_fetches}
WHERE http_status IS DISTINCT FROM 200
