-- Labelled per-entity features of the first period.
WITH snap AS (SELECT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
cohort AS (SELECT DISTINCT entity_id FROM snap),
prof AS (
  SELECT warehouse_id, entity_id,
         count(*) FILTER (WHERE status = 'P') AS p, count(*) FILTER (WHERE status = 'T') AS t,
         count(*) FILTER (WHERE status = 'A' AND excused = 'False') AS a,
         count(*) FILTER (WHERE status = 'A' AND excused = 'True') AS e
  FROM daily_status
  WHERE day BETWEEN DATE '2021-08-03' AND DATE '2022-06-08' AND status <> 'N/A'
    AND entity_id IN (SELECT entity_id FROM cohort)
  GROUP BY warehouse_id, entity_id),
present AS (
  SELECT entity_id, count(*) AS n FROM daily_status
  WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-08' AND status = 'P' GROUP BY entity_id),
label AS (
  SELECT s.entity_id, coalesce(p.n, 0) < 5 AS attrited FROM snap s LEFT JOIN present p USING (entity_id)),
inc AS (
  SELECT entity_id, count(*) FILTER (WHERE starts_with(kind, 'REPRIMAND')) AS r,
         count(*) FILTER (WHERE starts_with(kind, 'SUSPENSION')) AS s
  FROM incidents WHERE day BETWEEN DATE '2021-08-03' AND DATE '2022-06-08' GROUP BY entity_id),
attr AS (
  SELECT entity_id, gender, ethnicity, level, CASE WHEN site = 'SC-AL2' THEN 'SC-AL' ELSE site END AS site,
         language_support, learning_support, meal_support
  FROM demographics WHERE day = DATE '2022-06-08' AND entity_id IN (SELECT entity_id FROM cohort)),
addr AS (SELECT entity_id, min(address) AS address FROM contacts GROUP BY entity_id),
outl AS (
  SELECT warehouse_id, bool_or(coalesce(is_outlier, false)) AS outlier
  FROM outlier_runs WHERE year(run_at) = 2022 GROUP BY warehouse_id)
SELECT pr.entity_id,
       CASE WHEN ei.first_day >= DATE '2021-06-22' THEN 'New' ELSE 'Returning' END AS tenure,
       dm.gender, dm.ethnicity, dm.level, dm.site, ad.address,
       CASE WHEN t + p > 0 THEN ((20000 * t + (t + p)) // (2 * (t + p))) / 10000.0 ELSE 0.0 END AS tardy_rate,
       CASE WHEN p + t + a + e > 0 THEN ((20000 * a + (p + t + a + e)) // (2 * (p + t + a + e))) / 10000.0 ELSE 0.0 END AS absent_rate,
       CAST(coalesce(i.r, 0) AS BIGINT) AS reprimands, CAST(coalesce(i.s, 0) AS BIGINT) AS suspensions,
       dm.language_support, dm.learning_support, dm.meal_support,
       coalesce(o.outlier, false) AS outlier, l.attrited
FROM prof pr
LEFT JOIN inc i ON i.entity_id = pr.entity_id
LEFT JOIN attr dm ON dm.entity_id = pr.entity_id
LEFT JOIN addr ad ON ad.entity_id = pr.entity_id
LEFT JOIN label l ON l.entity_id = pr.entity_id
LEFT JOIN entity_info ei ON ei.entity_id = pr.entity_id
LEFT JOIN outl o ON o.warehouse_id = pr.warehouse_id
WHERE dm.level <> '12'
