SELECT start_station_id AS station_id FROM service_rows GROUP BY ALL ORDER BY count(*) DESC, station_id LIMIT 1
