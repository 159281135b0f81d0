FROM (
    SELECT run_id, shard_tag, log_id,
        (sum(COLUMNS(* EXCLUDE (run_id, shard_tag, log_id)))
            OVER (PARTITION BY run_id, shard_tag ORDER BY log_id))::BIGINT
    FROM {{_counter_steps}}
)
WHERE done % 25 = 0
