-- Reprimands and suspensions per row, per period and site.
SELECT period, site, count(*) AS row_count, CAST(sum(reprimands) AS BIGINT) AS reprimands,
       CAST(sum(suspensions) AS BIGINT) AS suspensions,
       sum(reprimands) / count(*) AS reprimands_per_row, sum(suspensions) / count(*) AS suspensions_per_row
FROM (SELECT 'train' AS period, site, reprimands, suspensions FROM training_table
      UNION ALL SELECT 'score', site, reprimands, suspensions FROM scoring_table)
GROUP BY period, site
