-- Campaign results per brigade name of the funded request.
WITH rc AS (SELECT levy_id, count(DISTINCT id) AS report_count FROM reports GROUP BY levy_id),
eff AS (
  SELECT c.id AS campaign_id, c.request_id, c.accumulated, r.amount AS request_amount,
         CASE WHEN r.amount <> 0 THEN 100.0::DOUBLE * c.accumulated / r.amount END AS efficiency,
         CAST(coalesce(rc.report_count, 0) AS BIGINT) AS report_count, c.create_date
  FROM campaigns c JOIN requests r ON r.id = c.request_id LEFT JOIN rc ON rc.levy_id = c.id
),
look AS (
  SELECT r.id AS request_id, r.military_personnel_id, coalesce(r.brigade_id, p.brigade_id) AS brigade_id, b.name AS brigade_name, r.amount
  FROM requests r
  LEFT JOIN personnel p ON p.id = r.military_personnel_id
  LEFT JOIN brigades b ON b.id = coalesce(r.brigade_id, p.brigade_id)
)
SELECT l.brigade_name, CAST(count(*) AS BIGINT) AS campaigns,
       CAST(coalesce(sum(CAST(round_even(e.accumulated * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS total_accumulated,
       avg(e.efficiency) AS avg_efficiency,
       CAST(count(*) FILTER (WHERE e.report_count >= 1) AS BIGINT) AS reported_campaigns
FROM eff e JOIN look l ON l.request_id = e.request_id WHERE l.brigade_name IS NOT NULL GROUP BY l.brigade_name
