WITH words AS MATERIALIZED (
  SELECT word, count(*) AS n FROM {{_word_occurrences}} WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), shortened AS MATERIALIZED (
  SELECT word, n, place, left(word, place) || substr(word, place + 2) AS rest
  FROM (SELECT word, n, unnest(range(length(word))) AS place FROM words)
), near AS (
  SELECT a.word, b.word AS near, b.n AS near_n FROM shortened a JOIN shortened b USING (place, rest)
  WHERE a.word != b.word
  UNION SELECT a.word, b.word, b.n FROM shortened a JOIN words b ON a.rest = b.word
  UNION SELECT b.word, a.word, a.n FROM shortened a JOIN words b ON a.rest = b.word
), formed AS MATERIALIZED (
  SELECT word, n, count(near) AS n_near,
         if(max(near_n) >= 10 * n, first(near ORDER BY near_n DESC, near), NULL) AS form,
         if(max(near_n) >= 10 * n, max(near_n), NULL) AS form_n
  FROM words LEFT JOIN near USING (word)
  GROUP BY word, n
), chains AS (
  WITH RECURSIVE reached AS (
    SELECT word, word AS root, form AS further FROM formed
    UNION ALL SELECT reached.word, formed.word, formed.form FROM reached JOIN formed ON reached.further = formed.word
  )
  SELECT word, root FROM reached WHERE further IS NULL
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word)
