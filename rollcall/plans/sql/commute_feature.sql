-- Commute bin and label per commute row.
WITH t AS (
  SELECT entity_id, CASE WHEN transit_seconds IS NOT NULL AND NOT isnan(transit_seconds) THEN transit_seconds
                         ELSE walking_seconds END AS t
  FROM commutes),
b AS (
  SELECT entity_id, CAST(CASE WHEN t > 0 AND t <= 3600 AND NOT isnan(t) THEN ceil(t / 600) ELSE 7 END AS INTEGER) AS commute_bin
  FROM t)
SELECT entity_id, commute_bin,
       ['0-10 min', '10-20 min', '20-30 min', '30-40 min', '40-50 min', '50-60 min', '>60 min'][commute_bin] AS commute
FROM b
