SELECT *, coalesce(source IN ('net', 'cache-new', 'cache-old'), false) AS is_success,
    logged_at > TIMESTAMP '2024-01-24' AS is_recent
FROM crawl_log WHERE start_id IS NOT NULL AND end_id IS NOT NULL AND logged_at IS NOT NULL
