SELECT row_id, unnest(list_filter([
    if(start_station_id NOT IN (SELECT station_id FROM stations)
        OR end_station_id NOT IN (SELECT station_id FROM stations),
        'unknown_station', NULL),
    if(start_departure_time IS NULL OR dest_time IS NULL, 'no_schedule', NULL),
    if(len(list_filter([start_arrival_time, start_departure_time, dest_time, end_arrival_time, train_ends_time],
        lambda t: NOT regexp_full_match(t, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))) > 0, 'bad_time', NULL),
    if(train_name ILIKE '%Train No:%', 'swallowed_text', NULL),
    if(end_arrival_time != train_ends_time, 'terminus_mismatch', NULL),
    if(price_1st_rs < nullif(price_2nd_rs, 'NaN') OR least(price_1st_rs, price_2nd_rs) < nullif(price_3rd_rs, 'NaN'),
        'fare_order', NULL),
    if(total_distance_km <= 0, 'bad_distance', NULL)
], lambda name: name IS NOT NULL)) AS rule
FROM service_rows
