-- Data-scaled default priors: slopes Normal(0, 2.5 / sd), intercept and sigma scaled by s.
WITH p AS (
  SELECT j, name FROM (VALUES (2, 'absent_rate'), (3, 'reprimands'), (4, 'suspensions'), (5, 'language_support'),
                              (6, 'learning_support'), (7, 'meal_support'), (8, 'outlier'), (9, 'commute_bin'),
                              (10, 'area_incidents')) t(j, name)),
v AS (SELECT p.j, p.name, design_matrix.x[p.j] AS value FROM design_matrix, p),
m AS (SELECT j, name, avg(value) AS mean, stddev_pop(value) AS sd FROM v GROUP BY j, name),
s AS (SELECT sqrt(6.25 + coalesce(sum(CASE WHEN sd > 0 THEN (2.5 * mean / sd) ^ 2 END), 0)) AS s FROM m)
SELECT name AS parameter, 'Normal' AS family, 0.0 AS mu, CASE WHEN sd > 0 THEN 2.5 / sd END AS scale FROM m
UNION ALL
SELECT 'Intercept', 'Normal', 0.0, s FROM s
UNION ALL
SELECT 'sigma', 'HalfNormal', NULL, s FROM s
