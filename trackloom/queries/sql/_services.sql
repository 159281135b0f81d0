-- The first row per train and pair, with its valid times in seconds.
SELECT *, (dest_s - departure_s + 86400) % 86400 AS ride_s
FROM (
    SELECT *, seconds[1] AS departure_s, seconds[2] AS dest_s, seconds[3] AS end_s
    FROM (
        SELECT *, list_transform([start_departure_time, dest_time, end_arrival_time], lambda t:
            CASE WHEN regexp_full_match(t, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN epoch(t::TIME)::BIGINT END) AS seconds
        FROM {{_plain_rows}}
        QUALIFY row_number() OVER (PARTITION BY train_no, start_station_id, end_station_id ORDER BY row_id) = 1
    )
)
