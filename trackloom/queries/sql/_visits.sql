SELECT start_id, end_id, fetch_id, if(is_fresh, 'skip-recent', source) AS source
FROM {{_planned_pairs}}
LEFT JOIN {{pair_last_seen}} USING (start_id, end_id)
LEFT JOIN {{page_resolve}} USING (start_id, end_id)
