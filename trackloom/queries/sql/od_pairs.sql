SELECT *, pair_idx % 16 AS shard, 'shard_' || pair_idx % 16 || '_of_16' AS shard_tag
FROM (
    SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY s.row_id, e.row_id) - 1 AS pair_idx,
        s.station_id AS start_id, e.station_id AS end_id
    FROM stations s JOIN stations e USING (network_id)
    WHERE s.station_id != e.station_id
)
