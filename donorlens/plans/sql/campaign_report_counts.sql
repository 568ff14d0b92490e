-- Distinct reports per campaign, zero included.
SELECT c.id AS campaign_id, CAST(coalesce(r.n, 0) AS BIGINT) AS report_count
FROM campaigns c LEFT JOIN (SELECT levy_id, count(DISTINCT id) AS n FROM reports GROUP BY levy_id) r ON r.levy_id = c.id
