-- Null and dangling references of every link between the tables.
SELECT 'payments.user_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN user_id END) AS BIGINT) AS distinct_dangling
FROM payments
UNION ALL
SELECT 'requests.user_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN user_id END) AS BIGINT) AS distinct_dangling
FROM requests
UNION ALL
SELECT 'feedback.volunteer_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE volunteer_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE volunteer_id IS NOT NULL AND volunteer_id NOT IN (SELECT id FROM users)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN volunteer_id IS NOT NULL AND volunteer_id NOT IN (SELECT id FROM users) THEN volunteer_id END) AS BIGINT) AS distinct_dangling
FROM feedback
UNION ALL
SELECT 'requests.military_personnel_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE military_personnel_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE military_personnel_id IS NOT NULL AND military_personnel_id NOT IN (SELECT id FROM personnel)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN military_personnel_id IS NOT NULL AND military_personnel_id NOT IN (SELECT id FROM personnel) THEN military_personnel_id END) AS BIGINT) AS distinct_dangling
FROM requests
UNION ALL
SELECT 'personnel.brigade_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE brigade_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE brigade_id IS NOT NULL AND brigade_id NOT IN (SELECT id FROM brigades)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN brigade_id IS NOT NULL AND brigade_id NOT IN (SELECT id FROM brigades) THEN brigade_id END) AS BIGINT) AS distinct_dangling
FROM personnel
UNION ALL
SELECT 'requests.brigade_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE brigade_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE brigade_id IS NOT NULL AND brigade_id NOT IN (SELECT id FROM brigades)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN brigade_id IS NOT NULL AND brigade_id NOT IN (SELECT id FROM brigades) THEN brigade_id END) AS BIGINT) AS distinct_dangling
FROM requests
UNION ALL
SELECT 'campaigns.request_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE request_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT id FROM requests)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN request_id IS NOT NULL AND request_id NOT IN (SELECT id FROM requests) THEN request_id END) AS BIGINT) AS distinct_dangling
FROM campaigns
UNION ALL
SELECT 'reports.levy_id' AS link, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE levy_id IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE levy_id IS NOT NULL AND levy_id NOT IN (SELECT id FROM campaigns)) AS BIGINT) AS dangling_refs,
       CAST(count(DISTINCT CASE WHEN levy_id IS NOT NULL AND levy_id NOT IN (SELECT id FROM campaigns) THEN levy_id END) AS BIGINT) AS distinct_dangling
FROM reports
