-- Each dated donor payment with its month, the donor's cohort and the offset.
WITH p AS (SELECT DISTINCT ON (id) id, user_id, CAST(date_trunc('month', create_date) AS DATE) AS payment_month
           FROM payments WHERE user_id IS NOT NULL AND create_date IS NOT NULL),
c AS (SELECT user_id, min(payment_month) AS cohort FROM p GROUP BY user_id)
SELECT p.id, p.user_id, p.payment_month, c.cohort,
       CAST(12 * (year(p.payment_month) - year(c.cohort)) + month(p.payment_month) - month(c.cohort) AS INTEGER) AS period_offset
FROM p JOIN c USING (user_id)
