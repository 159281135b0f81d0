SELECT DISTINCT start_id, end_id FROM {{od_pairs}}
