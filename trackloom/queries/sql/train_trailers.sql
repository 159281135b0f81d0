WITH contexts AS {{anchor_context}}
SELECT page_id, anchor_seq, available_classes, train_ends_at, train_ends_time FROM {{_fields}}
