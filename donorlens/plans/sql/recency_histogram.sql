-- Days since each modelled donor's last gift in 20 equal-width bins.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
r AS (
  SELECT user_id, sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS c, count(amount) AS tx_count, min(create_date) AS first_date, max(create_date) AS last_date,
         (arg_max({'v': amount}, (create_date, id)) FILTER (WHERE create_date IS NOT NULL)).v AS last_amount
  FROM pay WHERE user_id IS NOT NULL GROUP BY user_id
),
f AS (
  SELECT user_id, CAST(c AS DOUBLE) / 100.0::DOUBLE AS total_amount, CAST(tx_count AS BIGINT) AS tx_count,
         CASE WHEN tx_count > 0 THEN (CAST(c AS DOUBLE) / 100.0::DOUBLE) / CAST(tx_count AS DOUBLE) END AS avg_amount,
         first_date, last_date, last_amount,
         CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_date)) / 86400000000::DOUBLE) AS INTEGER) AS recency,
         CASE WHEN first_date IS NOT NULL THEN CAST(greatest(1, 12 * (year(last_date) - year(first_date)) + month(last_date) - month(first_date) + 1) AS INTEGER) END AS months_active
  FROM r
),
feats AS (SELECT recency FROM f WHERE avg_amount IS NOT NULL AND recency IS NOT NULL AND months_active IS NOT NULL AND last_amount IS NOT NULL),
vals AS (SELECT CAST(recency AS DOUBLE) AS x FROM feats),
v AS (SELECT x FROM vals WHERE x IS NOT NULL),
b AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
binned AS (
  SELECT CASE WHEN b.mx = b.mn THEN 1 ELSE CAST(least(20, floor(20.0::DOUBLE * (v.x - b.mn) / (b.mx - b.mn)) + 1) AS INTEGER) END AS bin
  FROM v, b
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
grid AS (SELECT CAST(g.bin AS INTEGER) AS bin FROM range(1, 20 + 1) g(bin), b WHERE b.mn IS NOT NULL AND (b.mx > b.mn OR g.bin = 1))
SELECT g.bin,
       CASE WHEN b.mx = b.mn THEN b.mn ELSE b.mn + CAST(g.bin - 1 AS DOUBLE) * (b.mx - b.mn) / 20.0::DOUBLE END AS lo,
       CASE WHEN b.mx = b.mn THEN b.mn ELSE b.mn + CAST(g.bin AS DOUBLE) * (b.mx - b.mn) / 20.0::DOUBLE END AS hi,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
