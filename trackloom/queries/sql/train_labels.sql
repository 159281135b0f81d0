WITH contexts AS {{anchor_context}}
SELECT page_id, anchor_seq, train_type, frequency, train_name FROM {{_fields}}
