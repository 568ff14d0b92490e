-- Donors' spells of giving, parted by gaps of more than 90 whole days.
WITH p AS (SELECT DISTINCT ON (id) id, user_id, create_date, amount FROM payments WHERE user_id IS NOT NULL AND create_date IS NOT NULL),
gaps AS (
  SELECT *, floor((epoch_us(create_date) - epoch_us(lag(create_date) OVER w)) / 86400000000::DOUBLE) AS gap
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY create_date, id)
),
spells AS (
  SELECT *, 1 + count(*) FILTER (gap > 90) OVER (PARTITION BY user_id ORDER BY create_date, id ROWS UNBOUNDED PRECEDING) AS spell FROM gaps
)
SELECT user_id, CAST(spell AS INTEGER) AS spell, min(create_date) AS first_date, max(create_date) AS last_date, count(*) AS payments,
       coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) / 100.0::DOUBLE AS total_amount,
       CAST(max(gap) FILTER (gap > 90) AS INTEGER) AS lapse_days
FROM spells GROUP BY user_id, spell
