SELECT * EXCLUDE (page_id, anchor_seq), page_id
FROM (SELECT * REPLACE (regexp_replace(train_no, '^0+(.)', '\1') AS train_no) FROM {{_records}})
QUALIFY row_number() OVER (PARTITION BY train_no, start_station_id, end_station_id ORDER BY page_id, anchor_seq) = 1
