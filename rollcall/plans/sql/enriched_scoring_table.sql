-- Scoring rows with commute bin and label, and the current site's area and incident count.
SELECT t.*, coalesce(c.commute_bin, 7) AS commute_bin, coalesce(c.commute, '>60 min') AS commute,
       a.area, a.area_incidents
FROM scoring_table t LEFT JOIN commute_feature c ON c.entity_id = t.entity_id
LEFT JOIN area_exposure a ON a.site = t.site
