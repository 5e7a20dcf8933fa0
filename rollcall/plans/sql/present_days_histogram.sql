-- First-period cohort entities per present-days bucket (20 and above pooled).
WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
present AS (SELECT entity_id, count(*) AS n FROM daily_status
            WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-08' AND status = 'P' GROUP BY entity_id)
SELECT CAST(least(coalesce(n, 0), 20) AS INTEGER) AS bucket, count(*) AS entities
FROM cohort LEFT JOIN present USING (entity_id) GROUP BY 1
