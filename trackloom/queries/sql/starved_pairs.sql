SELECT start_id, end_id, count(*) FILTER (is_recent) AS n_recent,
    count(*) FILTER (is_recent AND source = 'skip-recent') AS n_skips,
    max(logged_at) FILTER (is_success) AS last_success_at, max(logged_at) + INTERVAL 7 DAY AS due_at
FROM {{_whole_entries}}
GROUP BY start_id, end_id HAVING bool_or(is_recent) AND NOT bool_or(is_recent AND is_success)
