SELECT run_id, shard_tag, sum(COLUMNS(* EXCLUDE (run_id, shard_tag, log_id)))::BIGINT
FROM {{_counter_steps}} GROUP BY run_id, shard_tag
