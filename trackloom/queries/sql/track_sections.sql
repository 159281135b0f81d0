WITH RECURSIVE rides AS MATERIALIZED (
    SELECT a.network_id, train_no, a.station_id AS low_id, b.station_id AS high_id,
        min(total_distance_km) FILTER (total_distance_km > 0 AND isfinite(total_distance_km)) AS km
    FROM {{_plain_rows}}
    JOIN stations a ON a.station_id = least(start_station_id, end_station_id)
    JOIN stations b ON b.station_id = greatest(start_station_id, end_station_id) AND b.network_id = a.network_id
    WHERE a.station_id != b.station_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT *, unnest([low_id, high_id]) AS near, unnest([high_id, low_id]) AS far
    FROM (
        SELECT network_id, low_id, high_id, min(km) AS length_km,
            row_number() OVER (ORDER BY min(km), low_id, high_id, network_id) AS place
        FROM rides WHERE km IS NOT NULL GROUP BY network_id, low_id, high_id
    )
), reached (network_id, start_id, end_id, worst) USING KEY (network_id, start_id, end_id) AS (
    -- A link is a section if every other chain between its ends has a link that ranks after it.
    SELECT network_id, near, far, place FROM links
    UNION ALL
    SELECT network_id, start_id, end_id, offer
    FROM (
        SELECT network_id, start_id, far AS end_id, min(greatest(worst, place)) AS offer
        FROM reached JOIN links USING (network_id) WHERE near = reached.end_id
        GROUP BY network_id, start_id, far
    )
    LEFT JOIN recurring.reached known USING (network_id, start_id, end_id)
    WHERE known.worst IS NULL OR offer < known.worst
), sections AS MATERIALIZED (
    SELECT links.* FROM links JOIN reached ON (start_id, end_id, worst) = (near, far, place)
), paths AS (
    SELECT network_id, near AS low_id, far AS high_id, [place] AS places FROM sections
    UNION ALL
    SELECT network_id, paths.low_id, far, list_append(places, place)
    FROM paths JOIN sections USING (network_id) WHERE near = paths.high_id AND place != places[-1]
), used AS (
    SELECT train_no, unnest(places) AS place FROM rides JOIN paths USING (network_id, low_id, high_id)
)
SELECT network_id, low_id, high_id, length_km, count(DISTINCT train_no) AS n_trains
FROM sections JOIN used USING (place)
GROUP BY ALL
