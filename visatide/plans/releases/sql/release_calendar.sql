WITH releases AS (
    SELECT feed_id, unnest(['2026-02', '2026-01', '2025-12']) AS release, unnest(['2026-03', '2026-02', '2026-01']) AS folder
    FROM (SELECT DISTINCT feed_id FROM release_archives)
), expected AS (
    SELECT feed_id, release,
           '/' || folder || '/' || release || unnest(['_nero.zip', '_nero_for_regional_and_northern_australia.zip'])
               AS expected_path
    FROM releases
)
SELECT expected.feed_id, release, expected_path, count(archive_id) AS attempts,
       CASE WHEN bool_or(http_status = 200) THEN 'downloaded' WHEN bool_or(http_status = 404) THEN 'not_found'
            WHEN count(archive_id) > 0 THEN 'failed' ELSE 'untried' END AS outcome
FROM expected
LEFT JOIN release_archives AS tried ON tried.feed_id = expected.feed_id AND ends_with(url, expected_path)
GROUP BY expected.feed_id, release, expected_path
