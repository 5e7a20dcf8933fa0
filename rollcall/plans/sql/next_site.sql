-- Next site of second-period cohort demographics rows: placement, then movement, then current site.
WITH mov AS (
  SELECT m.entity_id, coalesce(s.site, m.next_site) AS next_site
  FROM movements m LEFT JOIN site_areas s ON s.site = 'SC-' || m.next_site),
plc AS (
  SELECT p.entity_id,
         CASE WHEN p.projected_site IS NULL AND p.form_status IN ('Never Logged In', 'Not Returning', 'Logged In', 'Returning')
              THEN 'No School - Marked ' || p.form_status
              ELSE coalesce((SELECT min(s.site) FROM site_areas s WHERE s.site_title = p.projected_site), p.projected_site)
         END AS projected_site
  FROM placements p)
SELECT d.entity_id, d.site, coalesce(p.projected_site, m.next_site, d.site) AS next_site
FROM demographics d LEFT JOIN plc p ON p.entity_id = d.entity_id LEFT JOIN mov m ON m.entity_id = d.entity_id
WHERE d.day = DATE '2023-06-06' AND d.entity_id IN (SELECT entity_id FROM daily_status WHERE day = DATE '2023-06-06')
