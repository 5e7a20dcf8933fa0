WITH periods(period, start_day, snapshot) AS (VALUES ('first', DATE '2021-08-03', DATE '2022-06-08'), ('second', DATE '2022-08-03', DATE '2023-06-06')),
spans AS (
  SELECT period, entity_id, min(day) FILTER (status IN ('P', 'T')) AS first_attended, max(day) FILTER (status IN ('P', 'T')) AS last_attended,
         count(DISTINCT day) FILTER (status IN ('P', 'T')) AS attended_days, bool_or(day = snapshot) AS there
  FROM daily_status JOIN periods ON day BETWEEN start_day AND snapshot GROUP BY ALL),
latest AS (SELECT period, entity_id, max(day) AS day FROM demographics JOIN periods ON day BETWEEN start_day AND snapshot GROUP BY ALL),
sites AS (SELECT period, entity_id, min(CASE site WHEN 'SC-AL2' THEN 'SC-AL' ELSE site END) AS site FROM demographics JOIN latest USING (entity_id, day) GROUP BY ALL),
present AS (
  SELECT 'first' AS period, entity_id, count(*) AS n FROM daily_status WHERE status = 'P' AND day BETWEEN DATE '2022-08-03' AND DATE '2023-06-08' GROUP BY ALL
  UNION ALL
  SELECT 'second', entity_id, count(*) FROM daily_status_next WHERE status = 'P' AND day BETWEEN DATE '2023-08-03' AND DATE '2024-06-06' GROUP BY ALL)
SELECT period, entity_id, site, first_attended, last_attended, attended_days, coalesce(n, 0) >= 5 AS came_back
FROM spans LEFT JOIN sites USING (period, entity_id) LEFT JOIN present USING (period, entity_id)
WHERE first_attended IS NOT NULL AND NOT there
