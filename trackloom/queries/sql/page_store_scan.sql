SELECT fetch_id, start_id, end_id, store_index, octet_length(body) AS n_bytes,
    CASE WHEN try(decode(body)) IS NOT NULL THEN 'utf-8' WHEN body IS NOT NULL THEN 'iso-8859-1' END AS charset, html
FROM page_store JOIN {{_stored_pages}} ON page_id = fetch_id
WHERE tier = 'old' AND store_index BETWEEN 0 AND 3
