WITH pages AS (FROM route_pages)
SELECT page_id, text FROM {{_texts}}
