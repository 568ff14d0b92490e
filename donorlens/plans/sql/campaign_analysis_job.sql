-- Per campaign with a known request: raised as % of the request, and its reports.
WITH rc AS (SELECT levy_id, count(DISTINCT id) AS report_count FROM reports GROUP BY levy_id),
eff AS (
  SELECT c.id AS campaign_id, c.request_id, c.accumulated, r.amount AS request_amount,
         CASE WHEN r.amount <> 0 THEN 100.0::DOUBLE * c.accumulated / r.amount END AS efficiency,
         CAST(coalesce(rc.report_count, 0) AS BIGINT) AS report_count, c.create_date
  FROM campaigns c JOIN requests r ON r.id = c.request_id LEFT JOIN rc ON rc.levy_id = c.id
)
SELECT * FROM eff
