SELECT station_id, row_number() OVER (ORDER BY count(DISTINCT train_no) DESC, station_id) AS pos,
    count(DISTINCT train_no) AS n_trains,
    count(DISTINCT end_station_id) FILTER (start_station_id = station_id) AS n_destinations,
    count(DISTINCT start_station_id) FILTER (end_station_id = station_id) AS n_origins
FROM (SELECT *, unnest([start_station_id, end_station_id]) AS station_id FROM {{_plain_rows}})
GROUP BY station_id QUALIFY pos <= 100
