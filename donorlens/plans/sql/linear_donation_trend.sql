-- Least-squares line through daily totals, x in days since the first day.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
daily AS (SELECT CAST(create_date AS DATE) AS ds, CAST(coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS y
          FROM pay WHERE create_date IS NOT NULL GROUP BY 1),
pts AS (SELECT CAST(ds - (SELECT min(ds) FROM daily) AS DOUBLE) AS x, y FROM daily)
SELECT CAST(count(*) AS BIGINT) AS n_days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM pts
