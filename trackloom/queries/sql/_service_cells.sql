-- Each value of the service rows in a table named wide as a row of its own.
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, shard_tag, written_at))::VARCHAR FROM wide)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
