SELECT run_id, shard_tag, min(log_id) AS first_log_id, max(log_id) AS last_log_id, count(*) AS n_failures,
    count(*) FILTER (source = 'timeout') AS n_timeouts, min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, shard_tag ORDER BY log_id)
        - row_number() OVER (PARTITION BY run_id, shard_tag, source = 'net' ORDER BY log_id) AS streak
    FROM crawl_log WHERE source IN ('net', 'timeout', 'http', 'error')
)
WHERE source != 'net'
GROUP BY run_id, shard_tag, streak HAVING count(*) >= 3
