SELECT start_id, end_id, shard, fetch_id, octet_length(body) AS n_bytes,
    fetched_at <= TIMESTAMP '2024-01-17' AS is_expired
FROM page_store JOIN {{od_pairs}} USING (start_id, end_id)
WHERE code < 400 AND error_kind IS NULL AND octet_length(body) > 0
QUALIFY row_number()
    OVER (PARTITION BY start_id, end_id ORDER BY fetched_at DESC, fetch_id DESC, network_id, pair_idx) = 1
