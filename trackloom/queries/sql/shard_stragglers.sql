SELECT *, 60 * n_pairs / nullif(duration_s, 0) AS pairs_per_minute,
    median(duration_s) OVER (PARTITION BY run_id) AS run_median_s, duration_s > 2 * run_median_s AS is_straggler
FROM (
    SELECT run_id, shard_tag, count(*) AS n_pairs, date_sub('second', min(logged_at), max(logged_at)) AS duration_s
    FROM crawl_log WHERE logged_at <= TIMESTAMP '2024-01-31' GROUP BY ALL
)
