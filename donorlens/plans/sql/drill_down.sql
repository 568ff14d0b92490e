-- Drill-down of the users node: tenure in 20 equal-width bins.
WITH vals AS (SELECT CAST(CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(create_date)) / 86400000000::DOUBLE) AS INTEGER) AS DOUBLE) AS x FROM users),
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
