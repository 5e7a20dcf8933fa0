-- Not-return rate by tenth of the rounded absence rate.
SELECT CAST(least(CAST(round(absent_rate * 10000) AS BIGINT) // 1000, 9) AS INTEGER) AS band,
       count(*) AS row_count, count(*) FILTER (WHERE attrited) AS not_returned,
       count(*) FILTER (WHERE attrited) / count(*) AS not_returned_share
FROM training_table GROUP BY 1
