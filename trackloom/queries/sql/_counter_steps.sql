SELECT run_id, shard_tag, log_id, 1 AS done,
    if(source = 'skip-recent', 1, 0) AS skipped_recent, if(source IN ('cache-old', 'cache-new'), 1, 0) AS cache_hits,
    if(source = 'net', 1, 0) AS net_hits, if(source = 'timeout', 1, 0) AS timeouts,
    if(source = 'error', 1, 0) AS errors,
    if(source = 'http', 1, 0) AS http, coalesce(rows_written, 0) AS rows_written
FROM crawl_log
