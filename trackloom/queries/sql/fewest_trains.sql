WITH RECURSIVE reached (station_id, n_rides, previous_id) USING KEY (station_id) AS (
    SELECT station_id, 0::BIGINT, NULL::BIGINT FROM {{_busiest_origin}}
    UNION ALL
    SELECT end_station_id, min(n_rides) + 1, min(station_id)
    FROM reached JOIN service_rows ON start_station_id = station_id
    WHERE end_station_id NOT IN (SELECT station_id FROM recurring.reached)
    GROUP BY end_station_id
)
FROM reached
