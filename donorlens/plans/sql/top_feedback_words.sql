-- The ten most frequent non-stop words, ties to the code-point-first word.
WITH tok AS (
  SELECT id, volunteer_id,
         list_filter(string_split_regex(regexp_replace(lower(text), '[^\p{L}\p{N}_\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x{85}\p{Z}]+'), lambda w: w <> '') AS words
  FROM feedback WHERE text IS NOT NULL
),
w AS (SELECT volunteer_id, unnest(words) AS word FROM tok),
cw AS (SELECT * FROM w WHERE word NOT IN ('a','about','after','all','am','an','and','any','are','as','at','be','been','but','by','for','from','had','has','have','he','her','his','i','in','is','it','its','me','my','no','nor','not','of','on','or','our','she','so','that','the','their','them','they','this','to','too','very','was','we','were','with','you','your')),
c AS (SELECT word, count(*) AS occurrences FROM cw GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS word_rank, word, CAST(occurrences AS BIGINT) AS occurrences FROM c)
SELECT * FROM r WHERE word_rank <= 10
