-- The following parts read a table named pages with page_id, the two station ids and html.
SELECT * EXCLUDE (markup), {{_visible}} AS text
FROM (SELECT DISTINCT * EXCLUDE (html), {{_without_hidden}} AS markup FROM pages)
