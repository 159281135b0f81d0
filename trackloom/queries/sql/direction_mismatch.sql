WITH directions AS (
    SELECT *, least(start_station_id, end_station_id) AS low_id, greatest(start_station_id, end_station_id) AS high_id
    FROM {{_first_of_pair}}
)
SELECT low_id, high_id,
    CASE WHEN o.row_id IS NULL OR b.row_id IS NULL THEN 'one_way' WHEN o.total_distance_km != b.total_distance_km
        THEN 'distance'
        WHEN o.price_3rd_rs != b.price_3rd_rs THEN 'fare' END AS finding,
    o.total_distance_km AS out_km, b.total_distance_km AS back_km, o.price_3rd_rs AS out_fare,
    b.price_3rd_rs AS back_fare
FROM (FROM directions WHERE start_station_id < end_station_id) o
FULL JOIN (FROM directions WHERE start_station_id > end_station_id) b USING (low_id, high_id)
WHERE finding IS NOT NULL
