WITH departures AS (
    SELECT DISTINCT start_station_id, end_station_id, departure_s FROM {{_services}} WHERE departure_s IS NOT NULL
), gaps AS (
    SELECT start_station_id, end_station_id, a.departure_s,
        min((b.departure_s - a.departure_s + 86399) % 86400 + 1) AS gap,
        count(*) FILTER ((b.departure_s - a.departure_s + 86400) % 86400 < 3600) AS in_hour
    FROM departures a JOIN departures b USING (start_station_id, end_station_id) GROUP BY ALL
)
SELECT start_station_id, end_station_id, count(*) AS n_departures, min(gap) AS min_gap_s, max(gap) AS max_gap_s,
    sum(gap * gap) / 172800 AS mean_wait_s, max(in_hour) AS peak_departures
FROM gaps GROUP BY ALL
