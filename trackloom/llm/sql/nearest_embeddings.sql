WITH vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS number, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
  FROM embeddings
  WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
  SELECT q.number, q.vec_id AS query_id, c.vec_id,
         coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.number != c.number
  WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
