-- Incidents per report and area, without the welfare-check kind.
SELECT report, area, count(*) AS incidents FROM area_incidents
WHERE area IS NOT NULL AND kind IS DISTINCT FROM 'Wellbeing Call' GROUP BY report, area
