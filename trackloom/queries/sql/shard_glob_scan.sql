SELECT file_path, line_no,
    try_cast(regexp_extract(field['start_station_id'], '^[+-]?\d+$') AS BIGINT) AS start_station_id,
    try_cast(regexp_extract(field['end_station_id'], '^[+-]?\d+$') AS BIGINT) AS end_station_id,
    field['start_station_name'] AS start_station_name, field['end_station_name'] AS end_station_name,
    field['train_no'] AS train_no, field['available_classes'] AS available_classes,
    field['train_ends_at'] AS train_ends_at, field['train_ends_time'] AS train_ends_time,
    field['your_station'] AS your_station, field['start_arrival_time'] AS start_arrival_time,
    field['start_departure_time'] AS start_departure_time, field['dest_station'] AS dest_station,
    field['dest_time'] AS dest_time, field['end_arrival_time'] AS end_arrival_time, field['frequency'] AS frequency,
    field['train_name'] AS train_name, field['train_type'] AS train_type,
    try_cast(field['price_1st_rs'] AS DOUBLE) AS price_1st_rs,
    try_cast(field['price_2nd_rs'] AS DOUBLE) AS price_2nd_rs,
    try_cast(field['price_3rd_rs'] AS DOUBLE) AS price_3rd_rs,
    try_cast(field['total_distance_km'] AS DOUBLE) AS total_distance_km
FROM {{_csv_lines}}
WHERE file_path LIKE '%.partial.csv' AND fits
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND regexp_full_match(train_no, '\d+')
