WITH picks AS (
    SELECT fetch_id, if(tier = 'old', 'cache-old', 'cache-new') AS source
    FROM page_store SEMI JOIN {{_planned_pairs}} USING (start_id, end_id)
    WHERE tier = 'current' OR (tier = 'old' AND store_index BETWEEN 0 AND 3 AND code < 400 AND error_kind IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY start_id, end_id ORDER BY if(tier = 'old', store_index, 4), fetched_at DESC, fetch_id DESC) = 1
), pages AS (FROM {{_stored_pages}} WHERE page_id IN (SELECT fetch_id FROM picks)), contexts AS {{_anchors}}
SELECT * EXCLUDE (page_id) FROM {{_unique_records}} JOIN picks ON page_id = fetch_id
