-- Entities whose rows carry more than one warehouse id.
SELECT entity_id, count(DISTINCT warehouse_id) AS warehouse_ids, min(warehouse_id) AS min_warehouse_id,
       max(warehouse_id) AS max_warehouse_id, count(*) AS row_count
FROM daily_status WHERE warehouse_id IS NOT NULL GROUP BY entity_id HAVING count(DISTINCT warehouse_id) > 1
