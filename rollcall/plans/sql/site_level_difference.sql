-- Sites only in the training table (closed) or only in the scoring table (opened).
SELECT site, 'closed' AS change, count(*) AS row_count FROM training_table t
WHERE NOT EXISTS (SELECT 1 FROM scoring_table s WHERE s.site IS NOT DISTINCT FROM t.site) GROUP BY site
UNION ALL
SELECT site, 'opened', count(*) FROM scoring_table s
WHERE NOT EXISTS (SELECT 1 FROM training_table t WHERE t.site IS NOT DISTINCT FROM s.site) GROUP BY site
