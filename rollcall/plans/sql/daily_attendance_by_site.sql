-- Marked and attended daily rows per (day, site) for the entities at each site on the snapshot day.
WITH sites AS (
  SELECT DISTINCT entity_id, CASE WHEN site = 'SC-AL2' THEN 'SC-AL' ELSE site END AS site
  FROM demographics WHERE day = DATE '2022-06-08'
    AND entity_id IN (SELECT entity_id FROM daily_status WHERE day = DATE '2022-06-08'))
SELECT d.day, s.site, count(*) AS marked, count(*) FILTER (WHERE d.status IN ('P', 'T')) AS attended,
       count(*) FILTER (WHERE d.status IN ('P', 'T')) / count(*) AS attended_share
FROM daily_status d JOIN sites s ON s.entity_id = d.entity_id
WHERE d.day BETWEEN DATE '2021-08-03' AND DATE '2022-06-08' AND d.status IN ('P', 'T', 'A')
GROUP BY d.day, s.site
