WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS number, id, is_item,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), counts AS MATERIALIZED (
  SELECT number, id, is_item, n, term, count(*) AS tf
  FROM (SELECT number, id, is_item, len(terms) AS n, unnest(terms) AS term FROM texts)
  GROUP BY ALL
), corpus AS (
  SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM texts WHERE NOT is_item AND len(terms) > 0
), parts AS (
  SELECT number, id, term,
         floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))) AS part
  FROM counts, corpus
  WHERE NOT is_item
), scores AS (
  SELECT item.number, item.id AS item_id, parts.id AS doc_id, sum(part)::BIGINT AS score
  FROM counts item JOIN parts USING (term)
  WHERE item.is_item
  GROUP BY item.number, item.id, parts.number, parts.id
)
SELECT item_id, (row_number() OVER (PARTITION BY number ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
