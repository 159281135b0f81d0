SELECT start_id, end_id, max(logged_at) AS last_seen_at, last(source ORDER BY logged_at, log_id) AS last_source,
    max(logged_at) FILTER (is_success) AS last_success_at, count(*) AS n_entries
FROM {{_whole_entries}} GROUP BY ALL
