-- Scoring rows per (site, next site) and whether the next site is a leaving marker.
SELECT site, next_site, count(*) AS row_count, coalesce(starts_with(next_site, 'No School'), false) AS leaving
FROM scoring_table GROUP BY site, next_site
