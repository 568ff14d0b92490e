-- The seven KPIs at every month's start, each from all payments and users dated before it.
WITH pay AS (SELECT DISTINCT ON (id) user_id, create_date, CAST(round_even(amount * 100, 0) AS BIGINT) AS c
             FROM payments WHERE create_date IS NOT NULL),
months AS (SELECT CAST(unnest(range((SELECT date_trunc('month', min(create_date)) + INTERVAL 1 MONTH FROM pay),
                                    (SELECT date_trunc('month', max(create_date)) + INTERVAL 40 DAY FROM pay), INTERVAL 1 MONTH)) AS DATE) AS as_of),
totals AS (SELECT as_of, user_id, coalesce(sum(c), 0) AS c, coalesce(sum(c), 0)::DOUBLE / 100 AS total
           FROM months JOIN pay ON create_date < as_of WHERE user_id IS NOT NULL GROUP BY as_of, user_id),
known AS (SELECT as_of, count(*) AS n FROM months JOIN users ON create_date < as_of GROUP BY as_of),
stats AS (SELECT t.*, floor((epoch_us(t.as_of::TIMESTAMP) - epoch_us(u.create_date)) / 86400000000::DOUBLE) AS tenure
          FROM totals t LEFT JOIN users u ON u.id = t.user_id AND u.create_date < t.as_of)
SELECT m.as_of, coalesce(sum(c), 0)::DOUBLE / 100 AS total_donations, sum(c)::DOUBLE / 100 / nullif(count(user_id), 0) AS avg_donation, max(total) AS max_donation,
       count(user_id) AS unique_donors, 100.0::DOUBLE * count(user_id) / any_value(k.n) AS donor_share_pct, avg(tenure) AS avg_tenure_days,
       CASE WHEN count(tenure) > 1 AND var_pop(tenure) > 0 AND var_pop(total) FILTER (tenure IS NOT NULL) > 0 THEN corr(total, tenure) END AS tenure_total_corr
FROM months m LEFT JOIN stats s ON s.as_of = m.as_of LEFT JOIN known k ON k.as_of = m.as_of GROUP BY m.as_of
