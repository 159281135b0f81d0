WITH latest AS (
    SELECT * EXCLUDE (body), coalesce(code < 400, false) AND error_kind IS NULL AS is_good FROM page_store
    QUALIFY row_number() OVER (PARTITION BY start_id, end_id, tier ORDER BY fetched_at DESC, fetch_id DESC) = 1
), candidates AS (
    SELECT start_id, end_id, fetch_id, 'cache-old' AS source, 1 AS rule FROM page_store
    WHERE tier = 'old' AND store_index BETWEEN 0 AND 3 AND code < 400 AND error_kind IS NULL
    QUALIFY row_number() OVER (PARTITION BY start_id, end_id ORDER BY store_index, fetched_at DESC, fetch_id DESC) = 1
    UNION ALL
    SELECT start_id, end_id, fetch_id, 'cache-new', 2 FROM latest
    WHERE tier = 'current' AND fetched_at > TIMESTAMP '2024-01-17'
    UNION ALL
    SELECT start_id, end_id, fetch_id, 'cache-new', 4 FROM latest
    SEMI JOIN (FROM latest WHERE tier = 'net') USING (start_id, end_id) WHERE tier = 'current'
    UNION ALL
    SELECT start_id, end_id, fetch_id, source, if(is_good, 3, 5) FROM latest JOIN {{fetch_outcome}} USING (fetch_id)
    WHERE tier = 'net'
)
SELECT start_id, end_id, fetch_id, source, rule = 4 AS is_stale FROM candidates
QUALIFY rule = min(rule) OVER (PARTITION BY start_id, end_id)
