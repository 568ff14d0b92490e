-- Lexicon sentiment per feedback row with booster and negation rules.
WITH t AS (
  SELECT id, volunteer_id, text,
         list_filter(list_transform(regexp_extract_all(lower(text), '[\p{L}''’]+'), lambda w: regexp_replace(w, '^[''’]+|[''’]+$', '', 'g')), lambda w: w <> '') AS toks
  FROM feedback
),
x AS (SELECT id, toks, generate_subscripts(toks, 1) AS i FROM t WHERE text IS NOT NULL),
ctx AS (SELECT id, toks[i] AS word, CASE WHEN i > 1 THEN toks[i - 1] END AS p1, CASE WHEN i > 2 THEN toks[i - 2] END AS p2,
               CASE WHEN i > 3 THEN toks[i - 3] END AS p3 FROM x),
hits AS (
  SELECT c.id, l.valence AS v,
         coalesce(c.p1 IN ('very','really','extremely','absolutely','so','дуже'), false) AS boosted,
         coalesce(c.p1 IN ('not','no','never','don''t','doesn''t','didn''t','isn''t','wasn''t','won''t','can''t','не','ні','ніколи'), false)
         OR coalesce(c.p2 IN ('not','no','never','don''t','doesn''t','didn''t','isn''t','wasn''t','won''t','can''t','не','ні','ніколи'), false)
         OR coalesce(c.p3 IN ('not','no','never','don''t','doesn''t','didn''t','isn''t','wasn''t','won''t','can''t','не','ні','ніколи'), false) AS negated
  FROM ctx c JOIN lexicon l ON l.word = c.word
),
vals AS (
  SELECT id, (CASE WHEN boosted AND v > 0 THEN v + 0.293 WHEN boosted AND v < 0 THEN v - 0.293 ELSE v END)
             * (CASE WHEN negated THEN -0.74 ELSE 1.0 END) AS value
  FROM hits
),
s AS (SELECT id, sum(value) AS s FROM vals GROUP BY id)
SELECT t.id, t.volunteer_id,
       CASE WHEN t.text IS NOT NULL THEN coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15.0) END AS score
FROM t LEFT JOIN s ON s.id = t.id
