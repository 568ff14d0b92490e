-- Users, donors and donations per role between every two marks of the tenure slider, by filtering all users.
WITH pay AS (SELECT DISTINCT ON (id) * FROM payments),
totals AS (SELECT user_id, coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS c, count(amount) AS n
           FROM pay WHERE user_id IS NOT NULL GROUP BY user_id),
people AS (SELECT u.user_role, t.user_id, t.c, t.n,
                  CAST(floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(u.create_date)) / 86400000000::DOUBLE) AS BIGINT) AS x
           FROM users u LEFT JOIN totals t ON t.user_id = u.id WHERE u.create_date IS NOT NULL),
bounds AS (SELECT min(x) AS mn, max(x) AS mx FROM people),
marks AS (SELECT a.range AS a, b.range AS b FROM range(10) a, range(10) b WHERE a.range < b.range),
roles AS (SELECT DISTINCT user_role FROM people WHERE user_role IS NOT NULL)
SELECT r.user_role, CAST(m.a AS INTEGER) AS from_mark, CAST(m.b AS INTEGER) AS to_mark,
       count(p.x) AS users, count(p.user_id) AS donors, coalesce(sum(p.c), 0)::DOUBLE / 100 AS total_donations,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS transaction_count,
       CASE WHEN sum(p.n) > 0 THEN coalesce(sum(p.c), 0)::DOUBLE / 100 / sum(p.n) END AS avg_donation
FROM roles r CROSS JOIN marks m CROSS JOIN bounds k
LEFT JOIN people p ON p.user_role = r.user_role AND m.a * (k.mx - k.mn) <= 9 * (p.x - k.mn) AND 9 * (p.x - k.mn) <= m.b * (k.mx - k.mn)
GROUP BY r.user_role, m.a, m.b
