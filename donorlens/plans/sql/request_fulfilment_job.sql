-- Every request with its brigade, item, campaigns, money raised, shortfall and reports.
WITH raised AS (
  SELECT request_id, count(*) AS n, coalesce(sum(CAST(round(accumulated * 100) AS BIGINT)), 0) / 100.0::DOUBLE AS money
  FROM campaigns WHERE request_id IS NOT NULL GROUP BY request_id
),
filed AS (
  SELECT c.request_id, count(DISTINCT r.id) AS n, max(r.report_date) AS latest FROM reports r JOIN campaigns c ON c.id = r.levy_id GROUP BY c.request_id
)
SELECT r.id AS request_id, b.name AS brigade_name,
       coalesce(nullif(regexp_extract(r.description, '''([^'']+)''', 1), ''), 'Невідомо') AS product,
       r.amount AS requested_amount, coalesce(raised.n, 0) AS campaigns, coalesce(raised.money, 0.0::DOUBLE) AS raised_amount,
       CASE WHEN r.amount <> 0 THEN 100.0::DOUBLE * coalesce(raised.money, 0) / r.amount END AS funded_pct,
       CASE WHEN r.amount IS NOT NULL THEN greatest(round(r.amount - coalesce(raised.money, 0.0::DOUBLE), 2), 0.0::DOUBLE) END AS shortfall,
       coalesce(filed.n, 0) AS reports, filed.latest AS last_report_date
FROM requests r
LEFT JOIN personnel p ON p.id = r.military_personnel_id
LEFT JOIN brigades b ON b.id = coalesce(r.brigade_id, p.brigade_id)
LEFT JOIN raised ON raised.request_id = r.id
LEFT JOIN filed ON filed.request_id = r.id
