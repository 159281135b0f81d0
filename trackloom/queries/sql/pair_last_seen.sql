SELECT start_id, end_id, max(logged_at) AS last_seen_at,
    coalesce(max(logged_at) > TIMESTAMP '2024-01-24', false) AS is_fresh
FROM crawl_log WHERE start_id IS NOT NULL AND end_id IS NOT NULL
GROUP BY start_id, end_id
