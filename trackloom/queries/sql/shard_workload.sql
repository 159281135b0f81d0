WITH first_listings AS (
    FROM {{od_pairs}} QUALIFY row_number() OVER (PARTITION BY start_id, end_id ORDER BY network_id, pair_idx) = 1
), shards AS (
    SELECT 'shard_' || range || '_of_16' AS shard_tag FROM range(16) WHERE EXISTS (FROM stations)
)
SELECT shard_tag, count(pair_idx) AS planned, count(*) FILTER (is_fresh) AS recent, planned - recent AS due
FROM shards LEFT JOIN first_listings USING (shard_tag) LEFT JOIN {{pair_last_seen}} USING (start_id, end_id)
GROUP BY shard_tag
