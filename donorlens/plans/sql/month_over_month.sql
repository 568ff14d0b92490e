-- The last two observed months compared on total, donors and mean payment.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
m AS (
  SELECT CAST(date_trunc('month', create_date) AS DATE) AS month,
         CAST(coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS total_amount,
         CAST(count(DISTINCT user_id) AS DOUBLE) AS donors,
         coalesce(CASE WHEN count(amount) > 0 THEN (CAST(sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(count(amount) AS DOUBLE) END, 0.0) AS avg_payment
  FROM pay WHERE create_date IS NOT NULL GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM m),
two AS (SELECT (SELECT count(*) FROM m) >= 2 AS ok),
c AS (SELECT * FROM r WHERE rn = 1), p AS (SELECT * FROM r WHERE rn = 2),
rows AS (
  SELECT x.metric,
         CASE WHEN two.ok THEN (SELECT month FROM p) END AS prev_month,
         CASE WHEN two.ok THEN (SELECT month FROM c) END AS curr_month,
         CASE WHEN two.ok THEN x.prev ELSE 0.0 END AS previous,
         CASE WHEN two.ok THEN x.cur ELSE 0.0 END AS current
  FROM two, (
    SELECT 'total_amount' AS metric, (SELECT total_amount FROM p) AS prev, (SELECT total_amount FROM c) AS cur
    UNION ALL SELECT 'donors', (SELECT donors FROM p), (SELECT donors FROM c)
    UNION ALL SELECT 'avg_payment', (SELECT avg_payment FROM p), (SELECT avg_payment FROM c)
  ) x
)
SELECT metric, prev_month, curr_month, previous, current, current - previous AS delta,
       CASE WHEN previous = 0 THEN 0.0 ELSE 100.0 * (current - previous) / previous END AS delta_pct
FROM rows
