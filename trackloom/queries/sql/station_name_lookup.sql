SELECT row_id, start_station_id, end_station_id, s.station_name AS start_station_name,
    e.station_name AS end_station_name,
    s.station_name IS DISTINCT FROM r.start_station_name
        OR e.station_name IS DISTINCT FROM r.end_station_name AS changed
FROM service_rows r
LEFT JOIN {{_station_names}} s ON s.station_id = start_station_id
LEFT JOIN {{_station_names}} e ON e.station_id = end_station_id
