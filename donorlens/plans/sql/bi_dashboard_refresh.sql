-- The seven KPIs against the default targets; tenure is lower-is-better.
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
kpi AS (
  SELECT CAST(coalesce(sum(CAST(round_even(total_donations * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS total_donations,
         CASE WHEN count(*) > 0 THEN (CAST(coalesce(sum(CAST(round_even(total_donations * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE) / CAST(count(*) AS DOUBLE) END AS avg_donation,
         max(total_donations) AS max_donation,
         CAST(count(*) AS BIGINT) AS unique_donors,
         100.0::DOUBLE * CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM users) AS DOUBLE) AS donor_share_pct,
         avg(tenure_days) AS avg_tenure_days,
         CASE WHEN var_pop(CASE WHEN total_donations IS NOT NULL THEN tenure_days END) > 0
               AND var_pop(CASE WHEN tenure_days IS NOT NULL THEN total_donations END) > 0
              THEN corr(total_donations, tenure_days) END AS tenure_total_corr
  FROM stats
),
card AS (
  SELECT k.kpi, CAST(k.actual AS DOUBLE) AS actual, k.target, k.higher
  FROM kpi,
  LATERAL (VALUES
    ('total_donations', kpi.total_donations, 1000000.0::DOUBLE, true),
    ('avg_donation', kpi.avg_donation, 200.0::DOUBLE, true),
    ('max_donation', kpi.max_donation, 100000.0::DOUBLE, true),
    ('unique_donors', CAST(kpi.unique_donors AS DOUBLE), 5000.0::DOUBLE, true),
    ('donor_share_pct', kpi.donor_share_pct, 10.0::DOUBLE, true),
    ('avg_tenure_days', kpi.avg_tenure_days, 365.0::DOUBLE, false),
    ('tenure_total_corr', kpi.tenure_total_corr, 0.3::DOUBLE, true)
  ) AS k(kpi, actual, target, higher)
)
SELECT kpi, actual, target,
       CASE WHEN actual IS NULL OR isnan(actual) THEN false WHEN higher THEN actual >= target ELSE actual <= target END AS achieved
FROM card
