-- Placement rows per (site, form status), those lacking a projected site, and distinct entities.
SELECT site, form_status, count(*) AS row_count, count(*) FILTER (WHERE projected_site IS NULL) AS no_projection,
       count(DISTINCT entity_id) AS entities
FROM placements GROUP BY site, form_status
