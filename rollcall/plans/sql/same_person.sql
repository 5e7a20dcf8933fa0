-- Walks from every id along all links.
WITH RECURSIVE pairs AS (SELECT entity_id, warehouse_id FROM daily_status UNION SELECT entity_id, warehouse_id FROM daily_status_next),
known AS (SELECT warehouse_id, regexp_replace(external_id, '^\s+|\s+$', '', 'g') AS external_id FROM entities),
links AS (SELECT 'e' || entity_id AS a, 'w' || warehouse_id AS b FROM pairs WHERE warehouse_id IS NOT NULL
  UNION SELECT 'w' || warehouse_id, 'x' || external_id FROM known WHERE external_id <> ''),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(entity_id, node) AS (
  SELECT DISTINCT entity_id, 'e' || entity_id FROM pairs
  UNION SELECT entity_id, b FROM reached JOIN both_ways ON a = node)
SELECT entity_id, min(CAST(substr(node, 2) AS BIGINT)) FILTER (node[1] = 'e') AS person_id, count(*) FILTER (node[1] = 'e') AS entity_ids,
       count(*) FILTER (node[1] = 'w') AS warehouse_ids, count(*) FILTER (node[1] = 'x') AS external_ids
FROM reached GROUP BY entity_id
