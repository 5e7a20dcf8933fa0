-- The latest named site of the entity that is not after the incident's day.
WITH seen AS (SELECT entity_id, day, min(CASE site WHEN 'SC-AL2' THEN 'SC-AL' ELSE site END) AS site FROM demographics WHERE site IS NOT NULL GROUP BY ALL),
once AS (SELECT DISTINCT incident_id, entity_id, kind, day FROM incidents)
SELECT incident_id, o.entity_id, kind, o.day, s.day AS as_of, site
FROM once o ASOF LEFT JOIN seen s ON o.entity_id = s.entity_id AND o.day >= s.day
