-- Distinct donors per first-payment cohort and month offset 0..12.
WITH dm AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort
  FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', create_date) AS DATE) AS month
        FROM payments WHERE user_id IS NOT NULL AND create_date IS NOT NULL)
),
dmo AS (SELECT *, CAST(12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS INTEGER) AS period_offset FROM dm)
SELECT cohort, period_offset, CAST(count(*) AS BIGINT) AS donors FROM dmo WHERE period_offset BETWEEN 0 AND 12 GROUP BY 1, 2
