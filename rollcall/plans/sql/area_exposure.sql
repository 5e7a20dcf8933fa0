-- Per crosswalk site: area and the area's counted incidents in report 2q-2023.
WITH c AS (SELECT area, count(*) AS n FROM area_incidents
           WHERE report = '2q-2023' AND area IS NOT NULL AND kind IS DISTINCT FROM 'Wellbeing Call' GROUP BY area)
SELECT s.site, s.area, c.n AS area_incidents FROM site_areas s LEFT JOIN c ON c.area = s.area
