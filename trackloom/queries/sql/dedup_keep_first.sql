SELECT * EXCLUDE (shard_tag, written_at) FROM {{_plain_rows}}
QUALIFY row_id = min(row_id) OVER (PARTITION BY train_no, start_station_id, end_station_id)
