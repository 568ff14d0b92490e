-- Sum of donor totals per role and right-closed tenure bin (10 bins), empty cells 0.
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
rows AS (SELECT * FROM stats WHERE tenure_days IS NOT NULL),
b AS (SELECT min(tenure_days) AS mn, max(tenure_days) AS mx FROM rows),
binned AS (
  SELECT r.user_role,
         CASE WHEN b.mx = b.mn THEN 5
              ELSE least(10, greatest(1, CAST(ceil(CAST(10 * (r.tenure_days - b.mn) AS DOUBLE) / CAST(b.mx - b.mn AS DOUBLE)) AS INTEGER))) END AS bin,
         CAST(round_even(r.total_donations * 100, 0) AS BIGINT) AS c
  FROM rows r, b WHERE r.user_role IS NOT NULL
),
sums AS (SELECT user_role, bin, sum(c) AS c FROM binned GROUP BY user_role, bin),
grid AS (SELECT DISTINCT user_role, CAST(g.bin AS INTEGER) AS bin FROM binned, range(1, 11) g(bin))
SELECT g.user_role, g.bin,
       CASE WHEN b.mx = b.mn THEN CAST(b.mn AS DOUBLE) ELSE CAST(b.mn AS DOUBLE) + CAST(g.bin - 1 AS DOUBLE) * CAST(b.mx - b.mn AS DOUBLE) / 10.0::DOUBLE END AS lo,
       CASE WHEN b.mx = b.mn THEN CAST(b.mn AS DOUBLE) ELSE CAST(b.mn AS DOUBLE) + CAST(g.bin AS DOUBLE) * CAST(b.mx - b.mn AS DOUBLE) / 10.0::DOUBLE END AS hi,
       CAST(coalesce(s.c, 0) AS DOUBLE) / 100.0::DOUBLE AS total_donations
FROM grid g CROSS JOIN b LEFT JOIN sums s ON s.user_role = g.user_role AND s.bin = g.bin
