-- Tenure per entity_info row of a first-period cohort entity.
SELECT entity_id, first_day, CASE WHEN first_day >= DATE '2021-06-22' THEN 'New' ELSE 'Returning' END AS tenure
FROM entity_info
WHERE entity_id IN (SELECT entity_id FROM daily_status WHERE day = DATE '2022-06-08')
