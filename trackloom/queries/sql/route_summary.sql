SELECT start_station_id, end_station_id, count(*) AS n_trains,
    arg_min(start_departure_time, departure_s) AS first_departure,
    arg_max(start_departure_time, departure_s) AS last_departure,
    min(ride_s) AS fastest_s, first(train_no ORDER BY ride_s, train_no) FILTER (ride_s IS NOT NULL) AS fastest_train,
    avg(ride_s) AS mean_ride_s,
    min(list_min(list_filter([price_1st_rs, price_2nd_rs, price_3rd_rs],
        lambda p: p > 0 AND isfinite(p)))) AS lowest_fare
FROM {{_services}} GROUP BY ALL
