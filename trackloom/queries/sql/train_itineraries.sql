SELECT train_no, station_id, row_number() OVER (PARTITION BY train_no ORDER BY min(ahead) DESC, station_id) AS stop_seq,
    min(ahead) AS lead_s, count(*) AS n_sightings
FROM (
    SELECT train_no, unnest([start_station_id, end_station_id]) AS station_id,
        (end_s - unnest([departure_s, dest_s]) + 86400) % 86400 AS ahead
    FROM {{_services}}
)
WHERE ahead IS NOT NULL GROUP BY train_no, station_id
