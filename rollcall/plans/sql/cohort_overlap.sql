-- Entities in both snapshot cohorts, only the first or only the second.
WITH a AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
b AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2023-06-06')
SELECT 'both' AS category, (SELECT count(*) FROM a WHERE entity_id IN (SELECT entity_id FROM b)) AS entities
UNION ALL SELECT 'first_only', (SELECT count(*) FROM a WHERE entity_id NOT IN (SELECT entity_id FROM b))
UNION ALL SELECT 'second_only', (SELECT count(*) FROM b WHERE entity_id NOT IN (SELECT entity_id FROM a))
