-- Complete training rows as (entity_id, y, model_site, x); four predictors are z-scored over these same rows.
WITH d AS (
  SELECT * FROM enriched_training_table
  WHERE absent_rate IS NOT NULL AND reprimands IS NOT NULL AND suspensions IS NOT NULL
    AND language_support IS NOT NULL AND learning_support IS NOT NULL AND meal_support IS NOT NULL
    AND outlier IS NOT NULL AND commute_bin IS NOT NULL AND area_incidents IS NOT NULL),
m AS (
  SELECT avg(reprimands) AS mr, stddev_pop(reprimands) AS sr, avg(suspensions) AS ms, stddev_pop(suspensions) AS ss,
         avg(commute_bin) AS mc, stddev_pop(commute_bin) AS sc, avg(area_incidents) AS ma, stddev_pop(area_incidents) AS sa
  FROM d),
h AS (SELECT site, model_site FROM harmonize_levels WHERE period = 'train')
SELECT d.entity_id, CAST(d.attrited AS INTEGER) AS y, h.model_site,
       [1.0,
        CAST(d.absent_rate AS DOUBLE),
        CASE WHEN m.sr = 0 THEN 0.0 ELSE (d.reprimands - m.mr) / m.sr END,
        CASE WHEN m.ss = 0 THEN 0.0 ELSE (d.suspensions - m.ms) / m.ss END,
        CASE WHEN d.language_support THEN 1.0 ELSE 0.0 END,
        CASE WHEN d.learning_support THEN 1.0 ELSE 0.0 END,
        CASE WHEN d.meal_support THEN 1.0 ELSE 0.0 END,
        CASE WHEN d.outlier THEN 1.0 ELSE 0.0 END,
        CASE WHEN m.sc = 0 THEN 0.0 ELSE (d.commute_bin - m.mc) / m.sc END,
        CASE WHEN m.sa = 0 THEN 0.0 ELSE (d.area_incidents - m.ma) / m.sa END] AS x
FROM d CROSS JOIN m
LEFT JOIN h ON h.site IS NOT DISTINCT FROM d.site
