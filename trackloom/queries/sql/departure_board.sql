SELECT start_station_id AS station_id, train_no,
    row_number() OVER (PARTITION BY start_station_id ORDER BY start_departure_time, train_no) AS pos,
    start_departure_time AS departure, train_ends_at, frequency, train_type, n_destinations
FROM (
    SELECT *, count(*) OVER train AS n_destinations FROM {{_services}} WHERE departure_s IS NOT NULL
    WINDOW train AS (PARTITION BY start_station_id, train_no)
    QUALIFY row_id = min(row_id) OVER train
)
