WITH RECURSIVE texts AS (
  SELECT row_number() OVER () AS number, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
), sets AS MATERIALIZED (
  SELECT number, doc_id,
         CASE WHEN len(words) = 0 THEN []
              WHEN len(words) < 3 THEN [array_to_string(words, ' ')]
              ELSE list_distinct([w[1] || ' ' || w[2] || ' ' || w[3] FOR w IN list_zip(words, words[2:], words[3:])])
         END AS shingles
  FROM texts
), postings AS (
  SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
  SELECT a.number, b.number AS other
  FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.number != b.number
  GROUP BY a.number, b.number, a.size, b.size
  HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
  SELECT number, doc_id FROM sets
  UNION
  SELECT links.other, reached.doc_id FROM reached JOIN links USING (number)
)
SELECT sets.doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT number, min(doc_id) AS component_id FROM reached GROUP BY number) USING (number)
