SELECT start_station_id, end_station_id, day_of_week,
    count(*) FILTER (list_contains(running_days, day_of_week)) AS n_trains,
    count(*) FILTER (running_days IS NULL) AS n_undated
FROM (
    SELECT *, unnest(generate_series(1, 7)) AS day_of_week, CASE
        WHEN lower(frequency) IN ('daily', 'monday to sunday') THEN [1, 2, 3, 4, 5, 6, 7]
        WHEN lower(frequency) = 'monday to saturday' THEN [1, 2, 3, 4, 5, 6]
        WHEN lower(frequency) IN ('monday to friday', 'weekdays', 'mon-fri') THEN [1, 2, 3, 4, 5]
        WHEN lower(frequency) IN ('saturday and sunday', 'weekends') THEN [6, 7]
        WHEN lower(frequency) = 'saturday' THEN [6]
        WHEN lower(frequency) = 'sunday' THEN [7] END AS running_days
    FROM {{_services}}
)
GROUP BY ALL
