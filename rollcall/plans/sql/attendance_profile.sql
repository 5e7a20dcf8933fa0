-- Tardy and unexcused-absence rates per (warehouse id, entity) over the first-period window.
WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
g AS (
  SELECT warehouse_id, entity_id,
         count(*) FILTER (WHERE status = 'P') AS p,
         count(*) FILTER (WHERE status = 'T') AS t,
         count(*) FILTER (WHERE status = 'A' AND excused = 'False') AS a,
         count(*) FILTER (WHERE status = 'A' AND excused = 'True') AS e,
         min(day) AS first_day, max(day) AS last_day
  FROM daily_status
  WHERE day BETWEEN DATE '2021-08-03' AND DATE '2022-06-08' AND status <> 'N/A'
    AND entity_id IN (SELECT entity_id FROM cohort)
  GROUP BY warehouse_id, entity_id)
SELECT warehouse_id, entity_id, CAST(p AS BIGINT) AS present_days, CAST(t AS BIGINT) AS tardy_days,
       CAST(a AS BIGINT) AS absent_days, CAST(e AS BIGINT) AS excused_days,
       CASE WHEN t + p > 0 THEN ((20000 * t + (t + p)) // (2 * (t + p))) / 10000.0 ELSE 0.0 END AS tardy_rate,
       CASE WHEN p + t + a + e > 0 THEN ((20000 * a + (p + t + a + e)) // (2 * (p + t + a + e))) / 10000.0 ELSE 0.0 END AS absent_rate,
       first_day, last_day
FROM g
