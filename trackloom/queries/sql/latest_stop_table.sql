SELECT DISTINCT train_no, stop_seq, visit_id, network_id, arrival, departure, station FROM stop_rows
QUALIFY visit_id = max(visit_id) OVER (PARTITION BY train_no)
