WITH pages AS (FROM route_pages),
contexts AS (SELECT * REPLACE (own_left_ctx AS left_ctx, own_right_ctx AS right_ctx) FROM {{_anchors}})
FROM {{_unique_records}}
