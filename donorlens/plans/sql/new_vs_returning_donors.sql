-- Per month: first-time versus returning donors and their money.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
um AS (SELECT user_id, CAST(date_trunc('month', create_date) AS DATE) AS month, sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS c
       FROM pay WHERE user_id IS NOT NULL AND create_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, month = min(month) OVER (PARTITION BY user_id) AS is_new FROM um)
SELECT month, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_donors,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_donors,
       CAST(coalesce(sum(c) FILTER (WHERE is_new), 0) AS DOUBLE) / 100.0::DOUBLE AS new_amount,
       CAST(coalesce(sum(c) FILTER (WHERE NOT is_new), 0) AS DOUBLE) / 100.0::DOUBLE AS returning_amount
FROM f GROUP BY month
