FROM service_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY start_station_id, end_station_id)
