SELECT train_no, stop_seq, station AS from_station, lead(station) OVER run AS to_station,
    (lead(arrival_s) OVER run - departure_s + 86400) % 86400 AS run_s,
    (departure_s - arrival_s + 86400) % 86400 AS dwell_s
FROM {{_current_stops}}
WINDOW run AS (PARTITION BY train_no ORDER BY stop_seq)
QUALIFY lead(stop_seq) OVER run IS NOT NULL
