-- Donors per first-payment month, cohorts under five donors removed.
WITH f AS (SELECT user_id, min(CAST(date_trunc('month', create_date) AS DATE)) AS cohort
           FROM payments WHERE user_id IS NOT NULL AND create_date IS NOT NULL GROUP BY user_id)
SELECT cohort, CAST(count(*) AS BIGINT) AS donors FROM f GROUP BY cohort HAVING count(*) >= 5
