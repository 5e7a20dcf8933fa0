-- Entity-days with more than one row: rows, distinct whole rows and distinct statuses.
SELECT entity_id, day, count(*) AS row_count,
       count(DISTINCT (day, warehouse_id, entity_id, status, excused, loaded_at)) AS distinct_rows,
       count(DISTINCT status) AS statuses
FROM daily_status GROUP BY entity_id, day HAVING count(*) > 1
