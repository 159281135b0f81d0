WITH members AS MATERIALIZED (
    SELECT DISTINCT network_id, station_id FROM stations JOIN station_locations USING (station_id)
    WHERE isfinite(lat) AND isfinite(lon)
), tabled AS MATERIALIZED {{_current_stops}}, compared AS (
    -- The edit distance counts bytes, so the two names' characters beyond ASCII become control characters first.
    SELECT network_id, name, station_id, upper(trim(regexp_replace(station_name, ' +', ' ', 'g'), ' ')) AS listed,
        regexp_replace(name || listed, '[\x00-\x7F]', '', 'g') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 32)], '') AS narrow,
        levenshtein(translate(name, wide, narrow), translate(listed, wide, narrow)) AS distance
    FROM (SELECT DISTINCT network_id, name FROM tabled WHERE name != '') JOIN stations USING (network_id)
), calls AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY train_no) AS n_calls
    FROM (
        SELECT train_no, station_id
        FROM tabled JOIN (
            SELECT network_id, name, arg_min(station_id, (distance, station_id)) AS station_id
            FROM compared WHERE distance <= 2 GROUP BY ALL
        ) USING (network_id, name)
        WHERE coalesce(arrival_s, departure_s) IS NOT NULL
        UNION ALL SELECT train_no, station_id FROM {{train_itineraries}} ANTI JOIN tabled USING (train_no)
    ) SEMI JOIN members USING (station_id)
), running AS (
    SELECT train_no, arg_min(CASE
        WHEN lower(frequency) IN ('daily', 'monday to sunday') THEN 'daily'
        WHEN lower(frequency) IN ('monday to friday', 'weekdays', 'mon-fri') THEN 'weekdays'
        WHEN lower(frequency) IN ('saturday and sunday', 'weekends') THEN 'weekends'
        WHEN lower(frequency) IN ('monday to saturday', 'saturday', 'sunday', 'public holidays') THEN lower(frequency)
    END, row_id) AS phrase
    FROM {{_plain_rows}} GROUP BY train_no
), trips AS MATERIALIZED (
    SELECT train_no, phrase, n_calls, min(network_id) AS network_id
    FROM (
        SELECT train_no, n_calls, network_id FROM calls JOIN members USING (station_id)
        GROUP BY ALL HAVING count(*) = n_calls
    ) JOIN running USING (train_no)
    WHERE n_calls > 1 AND phrase IS NOT NULL GROUP BY ALL
), fares AS (
    SELECT unnest([price_1st_rs, price_2nd_rs, price_3rd_rs]) AS price
    FROM (FROM service_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY start_station_id, end_station_id))
    JOIN members a ON a.station_id = start_station_id
    JOIN members b ON b.station_id = end_station_id AND b.network_id = a.network_id
    JOIN networks ON networks.network_id = a.network_id
    WHERE currency IS NOT NULL AND start_station_id != end_station_id
), sizes (names, n_rows) AS (
    SELECT ['agency'], count(DISTINCT network_id) FROM stations
    UNION ALL SELECT ['stops'], count(DISTINCT station_id) FROM members
    UNION ALL SELECT ['trips', 'routes'], count(*) FROM trips
    UNION ALL SELECT ['stop_times'], count(*) FROM calls SEMI JOIN trips USING (train_no)
    UNION ALL SELECT ['calendar'], count(DISTINCT (network_id, phrase)) FROM trips
    UNION ALL SELECT ['calendar_dates'], count(DISTINCT (network_id, holiday_date))
        FROM public_holidays JOIN trips USING (network_id) WHERE phrase = 'public holidays' AND holiday_date IS NOT NULL
    UNION ALL SELECT ['fare_attributes', 'fare_rules'], count(*) FROM fares WHERE price > 0 AND isfinite(price)
)
SELECT unnest(names) AS feed_table, n_rows, 0::BIGINT AS n_broken_links FROM sizes
