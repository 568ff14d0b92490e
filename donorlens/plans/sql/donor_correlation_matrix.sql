-- Pairwise Pearson correlations of the numeric donor statistics (pairwise deletion).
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
  SELECT 'user_id' AS col_a, 'user_id' AS col_b,
         CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0 AND var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM stats
  UNION ALL
  SELECT 'user_id' AS col_a, 'total_donations' AS col_b,
         CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND total_donations IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0 AND var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0
              THEN corr(CAST(total_donations AS DOUBLE), CAST(user_id AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'user_id' AS col_a, 'transaction_count' AS col_b,
         CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND transaction_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0 AND var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0
              THEN corr(CAST(transaction_count AS DOUBLE), CAST(user_id AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'user_id' AS col_a, 'avg_donation' AS col_b,
         CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND avg_donation IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0 AND var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0
              THEN corr(CAST(avg_donation AS DOUBLE), CAST(user_id AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'user_id' AS col_a, 'tenure_days' AS col_b,
         CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND tenure_days IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0 AND var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0
              THEN corr(CAST(tenure_days AS DOUBLE), CAST(user_id AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'total_donations' AS col_a, 'user_id' AS col_b,
         CAST(count(*) FILTER (WHERE total_donations IS NOT NULL AND user_id IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0
              THEN corr(CAST(user_id AS DOUBLE), CAST(total_donations AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'total_donations' AS col_a, 'total_donations' AS col_b,
         CAST(count(*) FILTER (WHERE total_donations IS NOT NULL AND total_donations IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM stats
  UNION ALL
  SELECT 'total_donations' AS col_a, 'transaction_count' AS col_b,
         CAST(count(*) FILTER (WHERE total_donations IS NOT NULL AND transaction_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0
              THEN corr(CAST(transaction_count AS DOUBLE), CAST(total_donations AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'total_donations' AS col_a, 'avg_donation' AS col_b,
         CAST(count(*) FILTER (WHERE total_donations IS NOT NULL AND avg_donation IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0
              THEN corr(CAST(avg_donation AS DOUBLE), CAST(total_donations AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'total_donations' AS col_a, 'tenure_days' AS col_b,
         CAST(count(*) FILTER (WHERE total_donations IS NOT NULL AND tenure_days IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0
              THEN corr(CAST(tenure_days AS DOUBLE), CAST(total_donations AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'transaction_count' AS col_a, 'user_id' AS col_b,
         CAST(count(*) FILTER (WHERE transaction_count IS NOT NULL AND user_id IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0
              THEN corr(CAST(user_id AS DOUBLE), CAST(transaction_count AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'transaction_count' AS col_a, 'total_donations' AS col_b,
         CAST(count(*) FILTER (WHERE transaction_count IS NOT NULL AND total_donations IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0
              THEN corr(CAST(total_donations AS DOUBLE), CAST(transaction_count AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'transaction_count' AS col_a, 'transaction_count' AS col_b,
         CAST(count(*) FILTER (WHERE transaction_count IS NOT NULL AND transaction_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM stats
  UNION ALL
  SELECT 'transaction_count' AS col_a, 'avg_donation' AS col_b,
         CAST(count(*) FILTER (WHERE transaction_count IS NOT NULL AND avg_donation IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0
              THEN corr(CAST(avg_donation AS DOUBLE), CAST(transaction_count AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'transaction_count' AS col_a, 'tenure_days' AS col_b,
         CAST(count(*) FILTER (WHERE transaction_count IS NOT NULL AND tenure_days IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0
              THEN corr(CAST(tenure_days AS DOUBLE), CAST(transaction_count AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'avg_donation' AS col_a, 'user_id' AS col_b,
         CAST(count(*) FILTER (WHERE avg_donation IS NOT NULL AND user_id IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0 AND var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0
              THEN corr(CAST(user_id AS DOUBLE), CAST(avg_donation AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'avg_donation' AS col_a, 'total_donations' AS col_b,
         CAST(count(*) FILTER (WHERE avg_donation IS NOT NULL AND total_donations IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0 AND var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0
              THEN corr(CAST(total_donations AS DOUBLE), CAST(avg_donation AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'avg_donation' AS col_a, 'transaction_count' AS col_b,
         CAST(count(*) FILTER (WHERE avg_donation IS NOT NULL AND transaction_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0 AND var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0
              THEN corr(CAST(transaction_count AS DOUBLE), CAST(avg_donation AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'avg_donation' AS col_a, 'avg_donation' AS col_b,
         CAST(count(*) FILTER (WHERE avg_donation IS NOT NULL AND avg_donation IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0 AND var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM stats
  UNION ALL
  SELECT 'avg_donation' AS col_a, 'tenure_days' AS col_b,
         CAST(count(*) FILTER (WHERE avg_donation IS NOT NULL AND tenure_days IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0 AND var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0
              THEN corr(CAST(tenure_days AS DOUBLE), CAST(avg_donation AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'tenure_days' AS col_a, 'user_id' AS col_b,
         CAST(count(*) FILTER (WHERE tenure_days IS NOT NULL AND user_id IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN user_id IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0 AND var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(user_id AS DOUBLE) END) > 0
              THEN corr(CAST(user_id AS DOUBLE), CAST(tenure_days AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'tenure_days' AS col_a, 'total_donations' AS col_b,
         CAST(count(*) FILTER (WHERE tenure_days IS NOT NULL AND total_donations IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN total_donations IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0 AND var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(total_donations AS DOUBLE) END) > 0
              THEN corr(CAST(total_donations AS DOUBLE), CAST(tenure_days AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'tenure_days' AS col_a, 'transaction_count' AS col_b,
         CAST(count(*) FILTER (WHERE tenure_days IS NOT NULL AND transaction_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN transaction_count IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0 AND var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(transaction_count AS DOUBLE) END) > 0
              THEN corr(CAST(transaction_count AS DOUBLE), CAST(tenure_days AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'tenure_days' AS col_a, 'avg_donation' AS col_b,
         CAST(count(*) FILTER (WHERE tenure_days IS NOT NULL AND avg_donation IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN avg_donation IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0 AND var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(avg_donation AS DOUBLE) END) > 0
              THEN corr(CAST(avg_donation AS DOUBLE), CAST(tenure_days AS DOUBLE)) END AS corr
  FROM stats
  UNION ALL
  SELECT 'tenure_days' AS col_a, 'tenure_days' AS col_b,
         CAST(count(*) FILTER (WHERE tenure_days IS NOT NULL AND tenure_days IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0 AND var_pop(CASE WHEN tenure_days IS NOT NULL THEN CAST(tenure_days AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM stats
