SELECT * EXCLUDE (page_id, anchor_seq), page_id FROM {{service_records}}
QUALIFY row_number() OVER (PARTITION BY train_no, start_station_id, end_station_id ORDER BY page_id, anchor_seq) = 1
