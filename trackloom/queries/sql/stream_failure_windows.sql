SELECT run_id, window_start, count(*) AS n_requests, count(*) FILTER (source != 'net') AS n_failures,
    n_failures / n_requests AS failure_rate, n_requests >= 10 AND n_failures * 5 >= n_requests AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM crawl_log WHERE logged_at IS NOT NULL AND source IN ('net', 'timeout', 'http', 'error')
)
GROUP BY run_id, window_start
