-- Rows with an absence rate of at least 0.1 per period and site.
SELECT period, site, count(*) AS row_count, count(*) FILTER (WHERE absent_rate >= 0.1) AS chronic,
       count(*) FILTER (WHERE absent_rate >= 0.1) / count(*) AS chronic_share
FROM (SELECT 'train' AS period, site, absent_rate FROM training_table
      UNION ALL SELECT 'score', site, absent_rate FROM scoring_table)
GROUP BY period, site
