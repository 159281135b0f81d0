WITH wide AS {{_plain_rows}}, differing AS (
    SELECT train_no, start_station_id, end_station_id, string_agg(column_name, ',' ORDER BY column_name) AS differing
    FROM (
        SELECT train_no, start_station_id, end_station_id, column_name FROM {{_service_cells}} JOIN wide USING (row_id)
        GROUP BY ALL HAVING count(DISTINCT [value]) > 1
    )
    GROUP BY ALL
)
SELECT train_no, start_station_id, end_station_id, count(*) AS n_rows,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (row_id, shard_tag, written_at)))) AS n_variants,
    count(DISTINCT shard_tag) AS n_shards, min(row_id) AS kept_row_id, differing
FROM wide JOIN differing USING (train_no, start_station_id, end_station_id)
GROUP BY train_no, start_station_id, end_station_id, differing
