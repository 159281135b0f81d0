FROM {{_stored_pages}}
WHERE page_id IN (SELECT fetch_id FROM {{_visits}} WHERE source IN ('cache-old', 'cache-new', 'net'))
