-- Correlations of accumulated, efficiency and report count across campaigns.
WITH rc AS (SELECT levy_id, count(DISTINCT id) AS report_count FROM reports GROUP BY levy_id),
eff AS (
  SELECT c.id AS campaign_id, c.request_id, c.accumulated, r.amount AS request_amount,
         CASE WHEN r.amount <> 0 THEN 100.0::DOUBLE * c.accumulated / r.amount END AS efficiency,
         CAST(coalesce(rc.report_count, 0) AS BIGINT) AS report_count, c.create_date
  FROM campaigns c JOIN requests r ON r.id = c.request_id LEFT JOIN rc ON rc.levy_id = c.id
)
  SELECT 'accumulated' AS col_a, 'accumulated' AS col_b,
         CAST(count(*) FILTER (WHERE accumulated IS NOT NULL AND accumulated IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN accumulated IS NOT NULL THEN CAST(accumulated AS DOUBLE) END) > 0 AND var_pop(CASE WHEN accumulated IS NOT NULL THEN CAST(accumulated AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM eff
  UNION ALL
  SELECT 'accumulated' AS col_a, 'efficiency' AS col_b,
         CAST(count(*) FILTER (WHERE accumulated IS NOT NULL AND efficiency IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN efficiency IS NOT NULL THEN CAST(accumulated AS DOUBLE) END) > 0 AND var_pop(CASE WHEN accumulated IS NOT NULL THEN CAST(efficiency AS DOUBLE) END) > 0
              THEN corr(CAST(efficiency AS DOUBLE), CAST(accumulated AS DOUBLE)) END AS corr
  FROM eff
  UNION ALL
  SELECT 'accumulated' AS col_a, 'report_count' AS col_b,
         CAST(count(*) FILTER (WHERE accumulated IS NOT NULL AND report_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN report_count IS NOT NULL THEN CAST(accumulated AS DOUBLE) END) > 0 AND var_pop(CASE WHEN accumulated IS NOT NULL THEN CAST(report_count AS DOUBLE) END) > 0
              THEN corr(CAST(report_count AS DOUBLE), CAST(accumulated AS DOUBLE)) END AS corr
  FROM eff
  UNION ALL
  SELECT 'efficiency' AS col_a, 'accumulated' AS col_b,
         CAST(count(*) FILTER (WHERE efficiency IS NOT NULL AND accumulated IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN accumulated IS NOT NULL THEN CAST(efficiency AS DOUBLE) END) > 0 AND var_pop(CASE WHEN efficiency IS NOT NULL THEN CAST(accumulated AS DOUBLE) END) > 0
              THEN corr(CAST(accumulated AS DOUBLE), CAST(efficiency AS DOUBLE)) END AS corr
  FROM eff
  UNION ALL
  SELECT 'efficiency' AS col_a, 'efficiency' AS col_b,
         CAST(count(*) FILTER (WHERE efficiency IS NOT NULL AND efficiency IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN efficiency IS NOT NULL THEN CAST(efficiency AS DOUBLE) END) > 0 AND var_pop(CASE WHEN efficiency IS NOT NULL THEN CAST(efficiency AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM eff
  UNION ALL
  SELECT 'efficiency' AS col_a, 'report_count' AS col_b,
         CAST(count(*) FILTER (WHERE efficiency IS NOT NULL AND report_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN report_count IS NOT NULL THEN CAST(efficiency AS DOUBLE) END) > 0 AND var_pop(CASE WHEN efficiency IS NOT NULL THEN CAST(report_count AS DOUBLE) END) > 0
              THEN corr(CAST(report_count AS DOUBLE), CAST(efficiency AS DOUBLE)) END AS corr
  FROM eff
  UNION ALL
  SELECT 'report_count' AS col_a, 'accumulated' AS col_b,
         CAST(count(*) FILTER (WHERE report_count IS NOT NULL AND accumulated IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN accumulated IS NOT NULL THEN CAST(report_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN report_count IS NOT NULL THEN CAST(accumulated AS DOUBLE) END) > 0
              THEN corr(CAST(accumulated AS DOUBLE), CAST(report_count AS DOUBLE)) END AS corr
  FROM eff
  UNION ALL
  SELECT 'report_count' AS col_a, 'efficiency' AS col_b,
         CAST(count(*) FILTER (WHERE report_count IS NOT NULL AND efficiency IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN efficiency IS NOT NULL THEN CAST(report_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN report_count IS NOT NULL THEN CAST(efficiency AS DOUBLE) END) > 0
              THEN corr(CAST(efficiency AS DOUBLE), CAST(report_count AS DOUBLE)) END AS corr
  FROM eff
  UNION ALL
  SELECT 'report_count' AS col_a, 'report_count' AS col_b,
         CAST(count(*) FILTER (WHERE report_count IS NOT NULL AND report_count IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN var_pop(CASE WHEN report_count IS NOT NULL THEN CAST(report_count AS DOUBLE) END) > 0 AND var_pop(CASE WHEN report_count IS NOT NULL THEN CAST(report_count AS DOUBLE) END) > 0
              THEN 1.0::DOUBLE END AS corr
  FROM eff
