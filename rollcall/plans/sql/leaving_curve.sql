-- The share is worked out anew for each row, from all rows of the site up to it.
WITH daily AS (SELECT entity_id, day, status FROM daily_status UNION ALL SELECT entity_id, day, status FROM daily_status_next),
spans AS (SELECT entity_id, max(day) FILTER (status IN ('P', 'T')) - min(day) FILTER (status IN ('P', 'T')) AS days, max(day) >= DATE '2024-06-06' AS enrolled FROM daily GROUP BY entity_id),
graduated AS (SELECT DISTINCT entity_id FROM demographics d WHERE level = '12' AND day = (SELECT max(day) FROM demographics m WHERE m.entity_id = d.entity_id)),
sites AS (SELECT entity_id, min(CASE site WHEN 'SC-AL2' THEN 'SC-AL' ELSE site END) AS site FROM demographics
  JOIN (SELECT entity_id, min(day) AS day FROM demographics WHERE site IS NOT NULL GROUP BY entity_id) USING (entity_id, day) GROUP BY entity_id),
people AS (SELECT site, days, NOT enrolled AND graduated.entity_id IS NULL AS left_it FROM spans LEFT JOIN graduated USING (entity_id) LEFT JOIN sites USING (entity_id) WHERE days IS NOT NULL),
steps AS (SELECT t.site, t.days, count(*) AS at_risk, count(*) FILTER (p.days = t.days AND p.left_it) AS leavers
  FROM (SELECT DISTINCT site, days FROM people WHERE left_it) t JOIN people p ON p.site IS NOT DISTINCT FROM t.site AND p.days >= t.days GROUP BY ALL)
SELECT s.site, s.days, any_value(s.at_risk) AS at_risk, any_value(s.leavers) AS leavers, product(1 - u.leavers / u.at_risk) AS attending_share
FROM steps s JOIN steps u ON u.site IS NOT DISTINCT FROM s.site AND u.days <= s.days GROUP BY s.site, s.days
