-- One row per normalised word occurrence of each feedback text.
WITH tok AS (
  SELECT id, volunteer_id,
         list_filter(string_split_regex(regexp_replace(lower(text), '[^\p{L}\p{N}_\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda w: w <> '') AS words
  FROM feedback WHERE text IS NOT NULL
)
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS token
FROM (SELECT id, words, generate_subscripts(words, 1) AS pos FROM tok)
