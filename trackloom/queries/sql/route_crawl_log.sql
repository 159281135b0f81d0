WITH pages AS {{_visited_pages}}
SELECT TIMESTAMP '2024-01-31' AS logged_at, start_id, end_id, count(DISTINCT train_no) AS rows_written, source
FROM {{_visits}} LEFT JOIN {{_anchors}} ON page_id = fetch_id
WHERE source IS NOT NULL
GROUP BY start_id, end_id, source
