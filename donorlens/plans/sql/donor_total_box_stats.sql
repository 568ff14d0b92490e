-- Box-plot statistics of donor totals per stored role (linear quantiles).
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
),
g AS (SELECT user_role, total_donations AS v FROM stats WHERE user_role IS NOT NULL AND total_donations IS NOT NULL),
q AS (SELECT user_role, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM g GROUP BY user_role)
SELECT q.user_role, q.n, q.q1, q.median, q.q3,
       min(g.v) FILTER (WHERE g.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(g.v) FILTER (WHERE g.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE g.v < q.q1 - 1.5 * (q.q3 - q.q1) OR g.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN g ON g.user_role = q.user_role
GROUP BY q.user_role, q.n, q.q1, q.median, q.q3
