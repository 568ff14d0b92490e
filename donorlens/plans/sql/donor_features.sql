-- Per-donor model features and the churn label (recency over 90 days).
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
r AS (
  SELECT user_id, sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS c, count(amount) AS tx_count, min(create_date) AS first_date, max(create_date) AS last_date,
         (arg_max({'v': amount}, (create_date, id)) FILTER (WHERE create_date IS NOT NULL)).v AS last_amount
  FROM pay WHERE user_id IS NOT NULL GROUP BY user_id
),
f AS (
  SELECT user_id, CAST(c AS DOUBLE) / 100.0::DOUBLE AS total_amount, CAST(tx_count AS BIGINT) AS tx_count,
         CASE WHEN tx_count > 0 THEN (CAST(c AS DOUBLE) / 100.0::DOUBLE) / CAST(tx_count AS DOUBLE) END AS avg_amount,
         first_date, last_date, last_amount,
         CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_date)) / 86400000000::DOUBLE) AS INTEGER) AS recency,
         CASE WHEN first_date IS NOT NULL THEN CAST(greatest(1, 12 * (year(last_date) - year(first_date)) + month(last_date) - month(first_date) + 1) AS INTEGER) END AS months_active
  FROM r
)
SELECT user_id, total_amount, tx_count, avg_amount, first_date, last_date, last_amount, recency, months_active,
       CAST(tx_count AS DOUBLE) / CAST(months_active AS DOUBLE) AS frequency, CAST(recency > 90 AS INTEGER) AS churn
FROM f WHERE avg_amount IS NOT NULL AND recency IS NOT NULL AND months_active IS NOT NULL AND last_amount IS NOT NULL
