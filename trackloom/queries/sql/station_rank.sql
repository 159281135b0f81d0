WITH RECURSIVE links AS MATERIALIZED (
    SELECT start_station_id, end_station_id,
        count(DISTINCT train_no) / sum(count(DISTINCT train_no)) OVER (PARTITION BY start_station_id) AS share
    FROM {{_plain_rows}} WHERE start_station_id != end_station_id
    GROUP BY start_station_id, end_station_id
), nodes AS MATERIALIZED (
    SELECT station_id, count(*) OVER () AS n, station_id NOT IN (SELECT start_station_id FROM links) AS is_dead_end
    FROM (SELECT DISTINCT unnest([start_station_id, end_station_id]) AS station_id FROM links)
), scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT station_id, n, is_dead_end, step + 1,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT end_station_id, sum(score * share) AS received
        FROM scores JOIN links ON start_station_id = station_id GROUP BY ALL
    ) ON end_station_id = station_id
    WHERE step < 20
)
SELECT station_id, score FROM scores WHERE step = 20
