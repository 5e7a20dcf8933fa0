-- Reprimands and suspensions per first-period cohort entity within the first-period window.
WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
i AS (
  SELECT entity_id,
         count(*) FILTER (WHERE starts_with(kind, 'REPRIMAND')) AS r,
         count(*) FILTER (WHERE starts_with(kind, 'SUSPENSION')) AS s
  FROM incidents WHERE day BETWEEN DATE '2021-08-03' AND DATE '2022-06-08'
  GROUP BY entity_id)
SELECT c.entity_id, CAST(coalesce(r, 0) AS BIGINT) AS reprimands, CAST(coalesce(s, 0) AS BIGINT) AS suspensions
FROM cohort c LEFT JOIN i USING (entity_id)
