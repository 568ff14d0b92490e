-- Payments, money and distinct donors for every subset of role, registration year and month.
WITH p AS (SELECT DISTINCT ON (id) id, user_id, create_date, amount FROM payments),
u AS (SELECT DISTINCT ON (id) id, user_role, create_date FROM users),
f AS (
  SELECT u.user_role, CAST(year(u.create_date) AS INTEGER) AS registration_year, CAST(date_trunc('month', p.create_date) AS DATE) AS month,
         p.user_id, p.amount
  FROM p LEFT JOIN u ON u.id = p.user_id
)
SELECT concat_ws(',', CASE WHEN grouping(user_role) = 0 THEN 'user_role' END,
                      CASE WHEN grouping(registration_year) = 0 THEN 'registration_year' END,
                      CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       user_role, registration_year, month, count(*) AS payments,
       coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) / 100.0::DOUBLE AS total_amount, count(DISTINCT user_id) AS donors
FROM f GROUP BY CUBE (user_role, registration_year, month)
