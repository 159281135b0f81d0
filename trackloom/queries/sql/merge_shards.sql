SELECT * EXCLUDE (file_path, line_no), file_path
FROM (SELECT * REPLACE (regexp_replace(train_no, '^0+(.)', '\1') AS train_no) FROM {{shard_glob_scan}})
QUALIFY row_number() OVER (PARTITION BY train_no, start_station_id, end_station_id ORDER BY file_path, line_no) = 1
