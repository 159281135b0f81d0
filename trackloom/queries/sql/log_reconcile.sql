SELECT shard_tag, start_id, end_id, coalesce(logged, 0) AS n_logged, coalesce(kept, 0) AS n_stored,
    CASE WHEN logged IS NULL THEN 'unlogged' WHEN n_stored > n_logged THEN 'surplus' ELSE 'missing' END AS verdict
FROM (
    SELECT shard_tag, start_id, end_id, coalesce(sum(rows_written), 0)::BIGINT AS logged
    FROM crawl_log WHERE start_id IS NOT NULL AND end_id IS NOT NULL GROUP BY ALL
)
FULL JOIN (
    SELECT shard_tag, start_station_id AS start_id, end_station_id AS end_id,
        count(*) AS kept FROM service_rows GROUP BY ALL
) USING (shard_tag, start_id, end_id)
WHERE n_logged != n_stored
