-- The fetches of the three collectors in one table.
SELECT 'release' AS source, archive_id AS fetch_id, url, fetched_at, http_status, error FROM release_archives
UNION ALL SELECT 'quota', page_id, url, fetched_at, http_status, error FROM quota_pages
UNION ALL SELECT 'program', page_id, url, fetched_at, http_status, error FROM program_pages
