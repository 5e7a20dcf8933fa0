-- Scoring z-scores with the moments of complete training rows (population SD).
WITH d AS (
  SELECT * FROM enriched_training_table
  WHERE absent_rate IS NOT NULL AND reprimands IS NOT NULL AND suspensions IS NOT NULL
    AND language_support IS NOT NULL AND learning_support IS NOT NULL AND meal_support IS NOT NULL
    AND outlier IS NOT NULL AND commute_bin IS NOT NULL AND area_incidents IS NOT NULL),
m AS (
  SELECT avg(reprimands) AS mr, stddev_pop(reprimands) AS sr, avg(suspensions) AS ms, stddev_pop(suspensions) AS ss,
         avg(commute_bin) AS mc, stddev_pop(commute_bin) AS sc, avg(area_incidents) AS ma, stddev_pop(area_incidents) AS sa
  FROM d)
SELECT s.entity_id, s.site,
       CASE WHEN m.sr = 0 THEN 0.0 * s.reprimands ELSE (s.reprimands - m.mr) / m.sr END AS z_reprimands,
       CASE WHEN m.ss = 0 THEN 0.0 * s.suspensions ELSE (s.suspensions - m.ms) / m.ss END AS z_suspensions,
       CASE WHEN m.sc = 0 THEN 0.0 * s.commute_bin ELSE (s.commute_bin - m.mc) / m.sc END AS z_commute_bin,
       CASE WHEN m.sa = 0 THEN 0.0 * s.area_incidents ELSE (s.area_incidents - m.ma) / m.sa END AS z_area_incidents
FROM enriched_scoring_table s, m
