SELECT station_id, station_name FROM stations
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY row_id DESC) = 1
