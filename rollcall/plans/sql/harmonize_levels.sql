-- Model site per period and site value.
WITH a AS (SELECT DISTINCT site FROM training_table), b AS (SELECT DISTINCT site FROM scoring_table)
SELECT 'train' AS period, a.site,
       CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.site IS NOT DISTINCT FROM a.site) THEN a.site ELSE 'Other' END AS model_site
FROM a
UNION ALL
SELECT 'score', b.site,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.site IS NOT DISTINCT FROM b.site) THEN b.site ELSE 'Other' END
FROM b
