-- Per brigade: money requested versus money raised for those requests.
WITH look AS (
  SELECT r.id AS request_id, r.military_personnel_id, coalesce(r.brigade_id, p.brigade_id) AS brigade_id, b.name AS brigade_name, r.amount
  FROM requests r
  LEFT JOIN personnel p ON p.id = r.military_personnel_id
  LEFT JOIN brigades b ON b.id = coalesce(r.brigade_id, p.brigade_id)
),
funded AS (SELECT request_id, sum(CAST(round_even(accumulated * 100, 0) AS BIGINT)) AS fc FROM campaigns WHERE request_id IS NOT NULL GROUP BY request_id),
agg AS (
  SELECT l.brigade_name, CAST(count(*) AS BIGINT) AS requests,
         CAST(coalesce(sum(CAST(round_even(l.amount * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS requested_amount,
         CAST(coalesce(sum(f.fc), 0) AS DOUBLE) / 100.0::DOUBLE AS funded_amount
  FROM look l LEFT JOIN funded f ON f.request_id = l.request_id
  WHERE l.brigade_name IS NOT NULL GROUP BY l.brigade_name
)
SELECT *, CASE WHEN requested_amount <> 0 THEN 100.0::DOUBLE * funded_amount / requested_amount END AS funded_pct FROM agg
