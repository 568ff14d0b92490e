-- Product-limit estimate of the share of campaigns still without a report after so many days.
WITH first AS (SELECT levy_id, min(report_date) AS at FROM reports GROUP BY levy_id),
waits AS (SELECT c.create_date, f.at < TIMESTAMP '2027-01-01' AS reported,
                 CASE WHEN f.at < TIMESTAMP '2027-01-01' THEN f.at ELSE TIMESTAMP '2027-01-01' END AS until
          FROM campaigns c LEFT JOIN first f ON f.levy_id = c.id
          WHERE c.create_date < TIMESTAMP '2027-01-01' AND (f.levy_id IS NULL OR f.at IS NOT NULL)),
days AS (SELECT greatest(0, CAST(floor((epoch_us(until) - epoch_us(create_date)) / 86400000000::DOUBLE) AS INTEGER)) AS days,
                coalesce(reported, false) AS reported FROM waits),
counts AS (SELECT days, count(*) AS n, count(*) FILTER (reported) AS reported FROM days GROUP BY days),
risk AS (SELECT *, sum(n) OVER (ORDER BY days DESC) AS at_risk FROM counts)
SELECT days, CAST(at_risk AS BIGINT) AS at_risk, reported,
       100 * product(1 - reported::DOUBLE / at_risk) OVER (ORDER BY days) AS waiting_pct
FROM risk WHERE reported > 0
