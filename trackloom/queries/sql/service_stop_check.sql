WITH stops AS {{_current_stops}}
SELECT s.train_no, start_station_id, end_station_id, stop_seq,
    CASE WHEN s.train_no NOT IN (SELECT train_no FROM stops) THEN 'no_table'
        WHEN stop_seq IS NULL THEN 'no_stop'
        WHEN t.departure_s IS NULL
            OR NOT regexp_full_match(coalesce(start_departure_time, ''), '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN 'no_time'
        WHEN left(start_departure_time, 5) = left(departure, 5) THEN 'agree' ELSE 'differ' END AS verdict
FROM {{_services}} s
LEFT JOIN stops t ON t.train_no = s.train_no
    AND t.name = upper(trim(regexp_replace(start_station_name, ' +', ' ', 'g'), ' '))
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY stop_seq) = 1
