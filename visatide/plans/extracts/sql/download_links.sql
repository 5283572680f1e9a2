SELECT DISTINCT extract_id,
       'https://reports.example' || if(starts_with(download_uri, '/anonap/'), '', '/anonap') || download_uri AS download_url,
       split_part(split_part(download_url, '?', 1), '/', -1) AS file_name,
       if(file_name ILIKE '%.csv', left(file_name, -4) || '.xlsx', NULL) AS workbook_name
FROM eoi_extracts
WHERE download_uri <> ''
