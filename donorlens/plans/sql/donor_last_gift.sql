-- First and last dated payment per donor and the latest payment's amount (ties to the highest id).
SELECT user_id, min(create_date) AS first_date, max(create_date) AS last_date,
       (arg_max({'v': amount}, (create_date, id)) FILTER (WHERE create_date IS NOT NULL)).v AS last_amount
FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
