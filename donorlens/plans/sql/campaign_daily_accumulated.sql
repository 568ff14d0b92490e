-- Money accumulated per campaign creation day, campaigns with a known request.
SELECT CAST(create_date AS DATE) AS ds,
       CAST(coalesce(sum(CAST(round_even(accumulated * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100.0::DOUBLE AS y
FROM campaigns WHERE create_date IS NOT NULL AND request_id IN (SELECT id FROM requests) GROUP BY 1
