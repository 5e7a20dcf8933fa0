-- Ten entities with the most daily rows.
SELECT CAST(row_number() OVER (ORDER BY n DESC, entity_id) AS INTEGER) AS rank, entity_id, n AS row_count,
       n / (SELECT count(*) FROM daily_status) AS share
FROM (SELECT entity_id, count(*) AS n FROM daily_status GROUP BY entity_id)
ORDER BY n DESC, entity_id LIMIT 10
