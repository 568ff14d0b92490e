-- Money given per donor of each first-payment cohort, month by month up to the latest month with payments.
WITH pay AS (SELECT DISTINCT ON (id) user_id, CAST(date_trunc('month', create_date) AS DATE) AS month,
                    CAST(round_even(amount * 100, 0) AS BIGINT) AS c
             FROM payments WHERE user_id IS NOT NULL AND create_date IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM pay GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort),
given AS (SELECT cohort, month, sum(c) AS c FROM pay JOIN firsts USING (user_id) GROUP BY cohort, month),
grid AS (SELECT cohort, n, CAST(unnest(range(cohort, (SELECT max(month) FROM pay) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
filled AS (SELECT g.cohort, g.month, g.n, CAST(coalesce(v.c, 0) AS BIGINT) AS c FROM grid g LEFT JOIN given v USING (cohort, month)),
summed AS (SELECT *, sum(c) OVER (PARTITION BY cohort ORDER BY month) AS upto FROM filled)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS period_offset, CAST(n AS BIGINT) AS cohort_size,
       c::DOUBLE / 100 AS amount, upto::DOUBLE / 100 AS cumulative_amount, upto::DOUBLE / 100 / n AS value_per_donor
FROM summed
