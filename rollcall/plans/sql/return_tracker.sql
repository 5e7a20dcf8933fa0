WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2023-06-06'),
present AS (
  SELECT entity_id, day, row_number() OVER (PARTITION BY entity_id ORDER BY day) AS place
  FROM daily_status_next WHERE status = 'P' AND day BETWEEN DATE '2023-08-03' AND DATE '2024-06-06')
SELECT entity_id, count(place) AS present_days, count(place) >= 5 AS returned, min(day) FILTER (place = 5) AS returned_on, max(day) AS last_present
FROM cohort LEFT JOIN present USING (entity_id) GROUP BY entity_id
