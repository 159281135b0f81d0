SELECT train_no, stop_seq, page_id, arrival, departure, station FROM {{stop_table_rows}}
QUALIFY page_id = max(page_id) OVER (PARTITION BY train_no)
