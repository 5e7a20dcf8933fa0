-- Distinct (entity, warehouse id) pairs on the first snapshot day, with the external id.
SELECT c.entity_id, c.warehouse_id, e.external_id
FROM (SELECT DISTINCT entity_id, warehouse_id FROM daily_status WHERE day = DATE '2022-06-08') c
LEFT JOIN entities e ON e.warehouse_id = c.warehouse_id
