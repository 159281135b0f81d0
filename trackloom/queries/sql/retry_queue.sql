SELECT start_id, end_id, arg_min(source, age) AS last_source, max(logged_at) AS last_failed_at,
    coalesce(min(age) FILTER (is_success) - 1, count(*)) AS n_failures,
    max(logged_at) FILTER (is_success) AS last_success_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY start_id, end_id ORDER BY logged_at DESC, log_id DESC) AS age
    FROM {{_whole_entries}} WHERE is_success OR source IN ('timeout', 'http', 'error')
)
GROUP BY start_id, end_id HAVING n_failures > 0
