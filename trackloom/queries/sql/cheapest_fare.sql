WITH RECURSIVE tickets AS MATERIALIZED (
    SELECT start_station_id, end_station_id, arg_min(price_3rd_rs, row_id) AS ticket
    FROM service_rows WHERE price_3rd_rs > 0 AND isfinite(price_3rd_rs) GROUP BY ALL
), reached (station_id, best_fare) USING KEY (station_id) AS (
    SELECT station_id, 0::DOUBLE FROM {{_busiest_origin}}
    UNION ALL
    SELECT end_station_id, offer
    FROM (SELECT end_station_id,
        min(best_fare + ticket) AS offer FROM reached JOIN tickets ON start_station_id = station_id GROUP BY ALL)
    LEFT JOIN recurring.reached known ON known.station_id = end_station_id
    WHERE known.best_fare IS NULL OR offer < known.best_fare
)
SELECT station_id, best_fare, ticket AS direct_fare
FROM reached LEFT JOIN (FROM tickets WHERE start_station_id = {{_busiest_origin}}) ON end_station_id = station_id
WHERE station_id != {{_busiest_origin}}
