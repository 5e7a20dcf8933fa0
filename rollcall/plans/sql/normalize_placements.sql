-- Placement rows with titles turned into codes and empty placements marked by form status.
SELECT p.entity_id, p.site,
       CASE WHEN p.projected_site IS NULL AND p.form_status IN ('Never Logged In', 'Not Returning', 'Logged In', 'Returning')
            THEN 'No School - Marked ' || p.form_status
            ELSE coalesce((SELECT min(s.site) FROM site_areas s WHERE s.site_title = p.projected_site), p.projected_site)
       END AS projected_site,
       p.form_status
FROM placements p
