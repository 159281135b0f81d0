WITH pages AS (FROM route_pages)
SELECT page_id, anchor_seq, train_no, left_ctx, right_ctx FROM {{_anchors}}
