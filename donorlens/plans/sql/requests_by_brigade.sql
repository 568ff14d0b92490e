-- Count, exact total and mean requested amount per brigade name.
WITH look AS (
  SELECT r.id AS request_id, r.military_personnel_id, coalesce(r.brigade_id, p.brigade_id) AS brigade_id, b.name AS brigade_name, r.amount
  FROM requests r
  LEFT JOIN personnel p ON p.id = r.military_personnel_id
  LEFT JOIN brigades b ON b.id = coalesce(r.brigade_id, p.brigade_id)
)
SELECT brigade_name, CAST(count(*) AS BIGINT) AS request_count,
       CAST(coalesce(sum(CAST(round_even(amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS total_amount,
       CASE WHEN count(amount) > 0 THEN (CAST(sum(CAST(round_even(amount * 100, 0) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(count(amount) AS DOUBLE) END AS avg_amount
FROM look WHERE brigade_name IS NOT NULL GROUP BY brigade_name
