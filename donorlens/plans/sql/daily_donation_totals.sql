-- Sum of donations per calendar day; absent days stay absent.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
daily AS (SELECT CAST(create_date AS DATE) AS ds, CAST(coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS y
          FROM pay WHERE create_date IS NOT NULL GROUP BY 1)
SELECT * FROM daily
