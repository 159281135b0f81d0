SELECT fetch_id, tier IN ('old', 'current') AS from_cache,
    CASE WHEN error_kind = 'read_timeout' THEN 'timeout' WHEN error_kind IS NOT NULL THEN 'error'
        WHEN NOT from_cache AND coalesce(code, 400) >= 400 THEN 'http' ELSE 'ok' END AS status,
    CASE WHEN status != 'ok' THEN status WHEN tier = 'old' THEN 'cache-old' WHEN tier = 'current' THEN 'cache-new'
        ELSE 'net' END AS source
FROM page_store
