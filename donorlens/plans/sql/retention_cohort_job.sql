-- Retention per cohort and offset, offsets 0..12, cohorts of at least five donors.
WITH dm AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort
  FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', create_date) AS DATE) AS month
        FROM payments WHERE user_id IS NOT NULL AND create_date IS NOT NULL)
),
dmo AS (SELECT *, CAST(12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS INTEGER) AS period_offset FROM dm),
counts AS (SELECT cohort, period_offset, count(*) AS donors FROM dmo WHERE period_offset BETWEEN 0 AND 12 GROUP BY 1, 2),
shown AS (SELECT DISTINCT period_offset FROM counts),
sizes AS (SELECT cohort, donors AS size FROM counts WHERE period_offset = 0 AND donors >= 5),
grid AS (SELECT s.cohort, s.size, o.period_offset FROM sizes s CROSS JOIN shown o),
cells AS (SELECT g.cohort, g.period_offset, g.size, CAST(coalesce(c.donors, 0) AS BIGINT) AS donors
          FROM grid g LEFT JOIN counts c ON c.cohort = g.cohort AND c.period_offset = g.period_offset),
q AS (SELECT *, (1000 * donors) // size AS qq, (1000 * donors) % size AS rr FROM cells)
SELECT cohort, CAST(period_offset AS INTEGER) AS period_offset, donors,
       CAST(qq + CASE WHEN 2 * rr > size THEN 1 WHEN 2 * rr = size AND qq % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 10.0::DOUBLE AS retention_pct
FROM q
