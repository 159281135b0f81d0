WITH cells AS MATERIALIZED (
    SELECT *, CASE WHEN field LIKE 'start%' THEN start_station_id WHEN field = 'dest_time' THEN end_station_id
            ELSE 0 END AS place,
        CASE WHEN is_borrowed THEN NULL
            WHEN field NOT LIKE '%time' OR regexp_full_match(stored, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN stored
        END AS sound
    FROM (SELECT *, contains(lower(train_name), 'train no:') AS is_borrowed FROM {{dedup_keep_first}})
    UNPIVOT INCLUDE NULLS (stored FOR field IN (
        start_arrival_time, start_departure_time, dest_time, end_arrival_time, frequency, train_name, train_type
    ))
), usual AS (
    SELECT train_no, field, place, sound AS commonest FROM cells WHERE sound IS NOT NULL
    GROUP BY train_no, field, place, sound
    QUALIFY row_number() OVER (PARTITION BY train_no, field, place ORDER BY count(*) DESC, min(row_id)) = 1
), mended AS (
    SELECT train_no, start_station_id, end_station_id, row_id,
        map_from_entries(list((field, coalesce(sound, commonest)))) AS fields,
        count(*) FILTER (coalesce(sound, commonest) IS DISTINCT FROM stored) AS n_changed
    FROM cells LEFT JOIN usual USING (train_no, field, place)
    GROUP BY ALL
)
SELECT train_no, start_station_id, end_station_id, row_id,
    fields['start_arrival_time'] AS start_arrival_time, fields['start_departure_time'] AS start_departure_time,
    fields['dest_time'] AS dest_time, fields['end_arrival_time'] AS end_arrival_time, fields['frequency'] AS frequency,
    fields['train_name'] AS train_name, fields['train_type'] AS train_type, n_changed
FROM mended
