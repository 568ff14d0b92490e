-- Per-donor totals, gift count, mean gift, role and floored tenure days.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
stats AS (
  SELECT t.user_id,
         CAST(coalesce(t.c, 0) AS DOUBLE) / 100.0::DOUBLE AS total_donations,
         t.n AS transaction_count,
         CASE WHEN t.n > 0 THEN (CAST(coalesce(t.c, 0) AS DOUBLE) / 100.0::DOUBLE) / CAST(t.n AS DOUBLE) END AS avg_donation,
         u.user_role,
         CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(u.create_date)) / 86400000000::DOUBLE) AS INTEGER) AS tenure_days
  FROM (SELECT user_id, sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS c, count(amount) AS n FROM pay WHERE user_id IS NOT NULL GROUP BY user_id) t
  LEFT JOIN users u ON u.id = t.user_id
)
SELECT user_id, total_donations, CAST(transaction_count AS BIGINT) AS transaction_count, avg_donation, user_role, tenure_days FROM stats
