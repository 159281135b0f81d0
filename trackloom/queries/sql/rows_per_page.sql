WITH pages AS (SELECT DISTINCT page_id, start_station_id, end_station_id FROM route_pages)
SELECT page_id, start_station_id, end_station_id, count(train_no) AS n_trains,
    count(DISTINCT train_no) FILTER (page_id = first_page) AS rows_written
FROM (
    SELECT *, min(page_id) OVER (PARTITION BY start_station_id, end_station_id, train_no) AS first_page
    FROM pages LEFT JOIN {{anchor_context}} USING (page_id)
)
GROUP BY ALL
