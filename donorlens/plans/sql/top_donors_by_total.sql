-- The ten donors with the largest totals, ties to the smaller user_id.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
t AS (SELECT user_id, CAST(coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS total_donations
      FROM pay WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_donations DESC, user_id) AS INTEGER) AS donor_rank, user_id, total_donations FROM t)
SELECT * FROM r WHERE donor_rank <= 10
