-- Per site of the training table: rows, not returned, share and mean absence rate.
SELECT site, count(*) AS row_count, count(*) FILTER (WHERE attrited) AS not_returned,
       count(*) FILTER (WHERE attrited) / count(*) AS not_returned_share, avg(absent_rate) AS mean_absent_rate
FROM training_table GROUP BY site
