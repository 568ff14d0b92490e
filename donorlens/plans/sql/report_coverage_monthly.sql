-- Per creation month: campaigns, reported campaigns, reports and coverage %.
WITH rc AS (SELECT levy_id, count(DISTINCT id) AS n FROM reports GROUP BY levy_id),
m AS (SELECT CAST(date_trunc('month', c.create_date) AS DATE) AS month, rc.n
      FROM campaigns c LEFT JOIN rc ON rc.levy_id = c.id WHERE c.create_date IS NOT NULL)
SELECT month, CAST(count(*) AS BIGINT) AS campaigns, CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS reported_campaigns,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reports,
       100.0::DOUBLE * CAST(count(*) FILTER (WHERE n > 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS coverage_pct
FROM m GROUP BY month
