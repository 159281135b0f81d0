SELECT run_id, shard_tag, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_pairs,
    coalesce(sum(rows_written), 0)::BIGINT AS rows_written
FROM (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY run_id, shard_tag ORDER BY logged_at) AS period
    FROM (
        SELECT *, logged_at - lag(logged_at)
            OVER (PARTITION BY run_id, shard_tag ORDER BY logged_at) > INTERVAL 300 SECOND
            AS is_break
        FROM crawl_log WHERE logged_at IS NOT NULL
    )
)
GROUP BY run_id, shard_tag, period
