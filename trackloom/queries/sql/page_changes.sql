SELECT page_id, start_station_id, end_station_id, previous_page_id, change,
    count(*) FILTER (change != 'same')
        OVER (PARTITION BY start_station_id, end_station_id ORDER BY fetched_at, page_id) AS version
FROM (
    SELECT *, lag(page_id) OVER in_time AS previous_page_id,
        CASE lag(text) OVER in_time = text WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'first' END AS change
    FROM (SELECT DISTINCT * EXCLUDE (html) FROM route_pages) JOIN {{page_text}} USING (page_id)
    WINDOW in_time AS (PARTITION BY start_station_id, end_station_id ORDER BY fetched_at, page_id)
)
