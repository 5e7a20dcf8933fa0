-- Movement rows with bare next-site codes of listed sites given their prefix.
SELECT m.entity_id, m.site, coalesce(s.site, m.next_site) AS next_site, m.level, m.next_level
FROM movements m LEFT JOIN site_areas s ON s.site = 'SC-' || m.next_site
