WITH sides AS (
    SELECT *, written_at = min(written_at) OVER pair AS is_old, written_at = max(written_at) OVER pair AS is_new,
        CASE WHEN regexp_full_match(start_departure_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(start_departure_time::TIME)::BIGINT END AS departure_s
    FROM {{_plain_rows}}
    WINDOW pair AS (PARTITION BY start_station_id, end_station_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY train_no, start_station_id, end_station_id, written_at)
)
SELECT train_no, start_station_id, end_station_id,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'withdrawn' ELSE 'retimed' END AS change,
    o.start_departure_time AS old_departure, n.start_departure_time AS new_departure,
    (n.departure_s - o.departure_s + 86400 + 43200) % 86400 - 43200 AS shift_s
FROM (FROM sides WHERE is_old AND NOT is_new) o
FULL JOIN (FROM sides WHERE is_new AND NOT is_old) n USING (train_no, start_station_id, end_station_id)
WHERE o.row_id IS NULL OR n.row_id IS NULL OR o.departure_s != n.departure_s
