WITH RECURSIVE links AS MATERIALIZED (
    SELECT start_station_id AS near, end_station_id AS far FROM service_rows
    UNION
    SELECT end_station_id, start_station_id FROM service_rows
), labelled (station_id, component_id) USING KEY (station_id) AS (
    SELECT station_id, station_id FROM (SELECT station_id FROM stations UNION SELECT near FROM links)
    UNION ALL
    SELECT far, min(labelled.component_id)
    FROM labelled
    JOIN links ON near = labelled.station_id
    JOIN recurring.labelled known ON known.station_id = far AND known.component_id > labelled.component_id
    GROUP BY far
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
