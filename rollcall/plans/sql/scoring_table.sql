-- Unlabelled per-entity features of the second period, with next site and next level.
WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2023-06-06'),
prof AS (
  SELECT warehouse_id, entity_id,
         count(*) FILTER (WHERE status = 'P') AS p, count(*) FILTER (WHERE status = 'T') AS t,
         count(*) FILTER (WHERE status = 'A' AND excused = 'False') AS a,
         count(*) FILTER (WHERE status = 'A' AND excused = 'True') AS e
  FROM daily_status
  WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-06' AND status <> 'N/A'
    AND entity_id IN (SELECT entity_id FROM cohort)
  GROUP BY warehouse_id, entity_id),
rep AS (
  SELECT entity_id, count(*) AS r FROM incidents
  WHERE day BETWEEN DATE '2021-08-03' AND DATE '2022-06-08' AND starts_with(kind, 'REPRIMAND') GROUP BY entity_id),
sus AS (
  SELECT entity_id, count(*) AS s FROM incidents
  WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-06' AND starts_with(kind, 'SUSPENSION') GROUP BY entity_id),
attr AS (
  SELECT entity_id, gender, ethnicity, level, site AS stored_site,
         CASE WHEN site = 'SC-AL2' THEN 'SC-AL' ELSE site END AS site,
         language_support, learning_support, meal_support
  FROM demographics WHERE day = DATE '2023-06-06' AND entity_id IN (SELECT entity_id FROM cohort)),
addr AS (SELECT entity_id, min(address) AS address FROM contacts GROUP BY entity_id),
outl AS (
  SELECT warehouse_id, bool_or(coalesce(is_outlier, false)) AS outlier
  FROM outlier_runs WHERE year(run_at) = 2023 GROUP BY warehouse_id),
mov AS (
  SELECT m.entity_id, coalesce(sa.site, m.next_site) AS next_site, m.next_level
  FROM movements m LEFT JOIN site_areas sa ON sa.site = 'SC-' || m.next_site),
plc AS (
  SELECT p.entity_id,
         CASE WHEN p.projected_site IS NULL AND p.form_status IN ('Never Logged In', 'Not Returning', 'Logged In', 'Returning')
              THEN 'No School - Marked ' || p.form_status
              ELSE coalesce((SELECT min(sa.site) FROM site_areas sa WHERE sa.site_title = p.projected_site), p.projected_site)
         END AS projected_site
  FROM placements p)
SELECT pr.entity_id, dm.gender, dm.ethnicity, dm.level,
       coalesce(mv.next_level, CASE dm.level WHEN 'K' THEN '1' WHEN '1' THEN '2' WHEN '2' THEN '3' WHEN '3' THEN '4'
         WHEN '4' THEN '5' WHEN '5' THEN '6' WHEN '6' THEN '7' WHEN '7' THEN '8' WHEN '8' THEN '9' WHEN '9' THEN '10'
         WHEN '10' THEN '11' WHEN '11' THEN '12' WHEN '12' THEN 'G' END) AS next_level,
       dm.site, coalesce(pl.projected_site, mv.next_site, dm.stored_site) AS next_site, ad.address,
       CASE WHEN t + p > 0 THEN ((20000 * t + (t + p)) // (2 * (t + p))) / 10000.0 ELSE 0.0 END AS tardy_rate,
       CASE WHEN p + t + a + e > 0 THEN ((20000 * a + (p + t + a + e)) // (2 * (p + t + a + e))) / 10000.0 ELSE 0.0 END AS absent_rate,
       CAST(coalesce(rep.r, 0) AS BIGINT) AS reprimands, CAST(coalesce(sus.s, 0) AS BIGINT) AS suspensions,
       dm.language_support, dm.learning_support, dm.meal_support,
       coalesce(o.outlier, false) AS outlier, ei.tenure
FROM prof pr
LEFT JOIN rep ON rep.entity_id = pr.entity_id
LEFT JOIN sus ON sus.entity_id = pr.entity_id
LEFT JOIN attr dm ON dm.entity_id = pr.entity_id
LEFT JOIN addr ad ON ad.entity_id = pr.entity_id
LEFT JOIN entity_info ei ON ei.entity_id = pr.entity_id
LEFT JOIN outl o ON o.warehouse_id = pr.warehouse_id
LEFT JOIN mov mv ON mv.entity_id = pr.entity_id
LEFT JOIN plc pl ON pl.entity_id = pr.entity_id
WHERE dm.level <> '12'
