-- Filter domains: sorted roles, tenure bounds, bounds of each donor's last gift date.
SELECT (SELECT list_sort(list(DISTINCT user_role)) FROM users WHERE user_role IS NOT NULL) AS roles,
       (SELECT min(CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(create_date)) / 86400000000::DOUBLE) AS INTEGER)) FROM users WHERE create_date IS NOT NULL) AS min_tenure_days,
       (SELECT max(CAST(floor((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(create_date)) / 86400000000::DOUBLE) AS INTEGER)) FROM users WHERE create_date IS NOT NULL) AS max_tenure_days,
       (SELECT min(d) FROM (SELECT max(create_date) AS d FROM payments WHERE user_id IS NOT NULL GROUP BY user_id)) AS min_last_date,
       (SELECT max(d) FROM (SELECT max(create_date) AS d FROM payments WHERE user_id IS NOT NULL GROUP BY user_id)) AS max_last_date
