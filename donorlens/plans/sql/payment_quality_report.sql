-- Data-quality counts for the payments export.
WITH d AS (SELECT DISTINCT ON (id) * FROM payments),
c AS (
  SELECT (SELECT count(*) FROM payments) AS total_rows, count(*) AS distinct_ids,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user,
         count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)) AS unknown_user,
         count(*) FILTER (WHERE amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE amount = 0) AS zero_amount,
         count(*) FILTER (WHERE amount < 0) AS negative_amount,
         count(*) FILTER (WHERE create_date IS NULL) AS null_date,
         count(*) FILTER (WHERE create_date < TIMESTAMP '2022-03-01' OR create_date >= TIMESTAMP '2027-01-01') AS out_of_span
  FROM d
)
SELECT k.check_name, CAST(k.rows AS BIGINT) AS rows FROM c, LATERAL (VALUES
  ('total_rows', c.total_rows), ('repeated_rows', c.total_rows - c.distinct_ids), ('distinct_ids', c.distinct_ids),
  ('null_user', c.null_user), ('unknown_user', c.unknown_user), ('null_amount', c.null_amount), ('zero_amount', c.zero_amount),
  ('negative_amount', c.negative_amount), ('null_date', c.null_date), ('out_of_span', c.out_of_span)) AS k(check_name, rows)
