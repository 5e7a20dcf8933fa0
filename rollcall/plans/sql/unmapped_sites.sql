-- Scoring sites with no crosswalk row carrying an area.
SELECT site, count(*) AS row_count FROM scoring_table s
WHERE NOT EXISTS (SELECT 1 FROM site_areas a WHERE a.site = s.site AND a.area IS NOT NULL) GROUP BY site
