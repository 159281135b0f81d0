SELECT * EXCLUDE (shard_tag) FROM {{_plain_rows}}
QUALIFY row_number()
    OVER (PARTITION BY train_no, start_station_id, end_station_id ORDER BY written_at DESC, row_id DESC) = 1
