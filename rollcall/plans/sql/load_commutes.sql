-- Commute rows with an entity id, NaN times as NULL.
SELECT entity_id, CASE WHEN isnan(transit_seconds) THEN NULL ELSE transit_seconds END AS transit_seconds,
       CASE WHEN isnan(walking_seconds) THEN NULL ELSE walking_seconds END AS walking_seconds
FROM commutes WHERE entity_id IS NOT NULL
