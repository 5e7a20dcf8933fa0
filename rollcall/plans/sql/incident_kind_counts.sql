-- Rows and distinct entities per stored incident kind, with its prefix category.
SELECT kind, count(*) AS row_count, count(DISTINCT entity_id) AS entities,
       CASE WHEN starts_with(kind, 'REPRIMAND') THEN 'reprimand' WHEN starts_with(kind, 'SUSPENSION') THEN 'suspension' END AS category
FROM incidents GROUP BY kind
