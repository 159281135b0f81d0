WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.network_id, near, far, min(total_distance_km) AS km
    FROM (
        SELECT total_distance_km,
            unnest([start_station_id, end_station_id]) AS near, unnest([end_station_id, start_station_id]) AS far
        FROM service_rows WHERE total_distance_km > 0 AND isfinite(total_distance_km)
    )
    JOIN stations a ON a.station_id = near
    JOIN stations b ON b.station_id = far AND b.network_id = a.network_id
    WHERE near != far GROUP BY ALL
), reached (network_id, start_id, end_id, distance_km) USING KEY (network_id, start_id, end_id) AS (
    FROM links
    UNION ALL
    SELECT network_id, start_id, end_id, offer
    FROM (
        SELECT network_id, start_id, far AS end_id, min(distance_km + km) AS offer
        FROM reached JOIN links USING (network_id) WHERE near = reached.end_id AND far != start_id
        GROUP BY network_id, start_id, far
    )
    LEFT JOIN recurring.reached known USING (network_id, start_id, end_id)
    WHERE known.distance_km IS NULL OR offer < known.distance_km
)
SELECT reached.*, km IS NOT NULL AS is_linked
FROM reached LEFT JOIN links ON links.network_id = reached.network_id AND near = start_id AND far = end_id
