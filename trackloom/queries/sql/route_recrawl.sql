WITH pages AS (FROM route_pages), contexts AS {{_anchors}}
SELECT * EXCLUDE (row_id), false AS is_new FROM {{dedup_keep_first}}
UNION ALL
SELECT * EXCLUDE (page_id), true FROM {{_unique_records}}
ANTI JOIN {{_plain_rows}} USING (train_no, start_station_id, end_station_id)
