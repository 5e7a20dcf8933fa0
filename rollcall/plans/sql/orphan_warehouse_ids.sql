-- Warehouse ids of the daily table missing from the entity dimension.
SELECT warehouse_id, count(*) AS row_count, count(DISTINCT entity_id) AS entities
FROM daily_status WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM entities)
GROUP BY warehouse_id
