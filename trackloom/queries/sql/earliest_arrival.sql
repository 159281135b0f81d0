WITH RECURSIVE legs AS MATERIALIZED (FROM {{_services}} WHERE ride_s IS NOT NULL),
reached (station_id, arrival_s, ready_s) USING KEY (station_id) AS (
    SELECT station_id, 21600::BIGINT, 21600::BIGINT FROM {{_busiest_origin}}
    UNION ALL
    SELECT end_station_id, offer, offer + 300
    FROM (
        SELECT end_station_id, min(ready_s + (departure_s - ready_s % 86400 + 86400) % 86400 + ride_s) AS offer
        FROM reached JOIN legs ON start_station_id = station_id GROUP BY ALL
    )
    LEFT JOIN recurring.reached known ON known.station_id = end_station_id
    WHERE known.arrival_s IS NULL OR offer < known.arrival_s
)
SELECT station_id, arrival_s FROM reached
