WITH calls AS (
    SELECT train_no, stop_seq, min(station_id) AS station_id FROM {{_current_stops}} JOIN stations USING (network_id)
    WHERE name != '' AND name = upper(trim(regexp_replace(station_name, ' +', ' ', 'g'), ' '))
    GROUP BY ALL
), implied AS (
    SELECT DISTINCT train_no, a.station_id AS start_station_id, b.station_id AS end_station_id
    FROM calls a JOIN calls b USING (train_no) WHERE a.stop_seq < b.stop_seq AND a.station_id != b.station_id
)
SELECT *, EXISTS (
    FROM service_rows r WHERE r.start_station_id = implied.start_station_id
        AND r.end_station_id = implied.end_station_id
) AS pair_has_rows
FROM implied ANTI JOIN {{_plain_rows}} USING (train_no, start_station_id, end_station_id)
