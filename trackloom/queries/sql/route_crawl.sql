WITH pages AS {{_visited_pages}}, contexts AS {{_anchors}}
SELECT * RENAME (page_id AS fetch_id) FROM {{_unique_records}}
