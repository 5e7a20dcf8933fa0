-- Snapshot-day demographics of first-period cohort entities, annex site merged.
SELECT entity_id, gender, ethnicity, level,
       CASE WHEN site = 'SC-AL2' THEN 'SC-AL' ELSE site END AS site,
       language_support, learning_support, meal_support
FROM demographics
WHERE day = DATE '2022-06-08'
  AND entity_id IN (SELECT entity_id FROM daily_status WHERE day = DATE '2022-06-08')
