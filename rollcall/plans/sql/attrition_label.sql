-- Present days in the outcome window per first-period cohort entity, and the did-not-return label.
WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
present AS (
  SELECT entity_id, count(*) AS n FROM daily_status
  WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-08' AND status = 'P'
  GROUP BY entity_id)
SELECT c.entity_id, CAST(coalesce(p.n, 0) AS BIGINT) AS present_days, coalesce(p.n, 0) < 5 AS attrited
FROM cohort c LEFT JOIN present p USING (entity_id)
