-- Rows and distinct entities per calendar month and status.
SELECT CAST(date_trunc('month', day) AS DATE) AS month, status, count(*) AS row_count,
       count(DISTINCT entity_id) AS entities
FROM daily_status GROUP BY 1, 2
