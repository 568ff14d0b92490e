-- Per-product demand among requests matching the generator topic.
SELECT coalesce(nullif(regexp_extract(description, '''([^'']+)''', 1), ''), 'Невідомо') AS product, CAST(count(*) AS BIGINT) AS request_count,
       CAST(coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS total_amount,
       CASE WHEN count(amount) > 0 THEN (CAST(sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(count(amount) AS DOUBLE) END AS avg_amount
FROM requests WHERE regexp_matches(description, '(?i)генератор|generator') GROUP BY 1
