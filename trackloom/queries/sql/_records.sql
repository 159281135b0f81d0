SELECT page_id, anchor_seq, start_station_id, end_station_id,
    s.station_name AS start_station_name, e.station_name AS end_station_name,
    train_no, available_classes, train_ends_at, train_ends_time, your_station, start_arrival_time, start_departure_time,
    dest_station, dest_time, end_arrival_time, frequency, train_name, train_type,
    price_1st_rs, price_2nd_rs, price_3rd_rs, total_distance_km
FROM {{_fields}}
JOIN {{_fares}} USING (page_id)
LEFT JOIN {{_station_names}} s ON s.station_id = start_station_id
LEFT JOIN {{_station_names}} e ON e.station_id = end_station_id
