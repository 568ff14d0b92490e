-- The donor table by total in cents and user id, in pages of 15 rows.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
totals AS (SELECT user_id, coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS c, count(amount) AS n
           FROM pay WHERE user_id IS NOT NULL GROUP BY user_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY c DESC, user_id) AS row_rank FROM totals)
SELECT row_rank, (row_rank - 1) // 15 AS page, user_id, c::DOUBLE / 100 AS total_donations, n AS transaction_count,
       CASE WHEN n > 0 THEN c::DOUBLE / 100 / n END AS avg_donation, u.user_role,
       CAST(floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(u.create_date)) / 86400000000::DOUBLE) AS INTEGER) AS tenure_days
FROM ranked LEFT JOIN users u ON u.id = user_id
