-- Second-period counts per entity over the latest row of each (entity, day).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, day
                                 ORDER BY loaded_at DESC, status ASC NULLS LAST, excused ASC NULLS LAST,
                                          warehouse_id ASC NULLS LAST) AS rn
    FROM daily_status) WHERE rn = 1 AND day BETWEEN DATE '2022-08-03' AND DATE '2023-06-06'),
g AS (
  SELECT entity_id, count(*) FILTER (WHERE status = 'P') AS p, count(*) FILTER (WHERE status = 'T') AS t,
         count(*) FILTER (WHERE status = 'A' AND excused = 'False') AS a,
         count(*) FILTER (WHERE status = 'A' AND excused = 'True') AS e
  FROM latest GROUP BY entity_id)
SELECT entity_id, CAST(p AS BIGINT) AS present_days, CAST(t AS BIGINT) AS tardy_days, CAST(a AS BIGINT) AS absent_days,
       CAST(e AS BIGINT) AS excused_days,
       CASE WHEN p + t + a + e > 0 THEN ((20000 * a + (p + t + a + e)) // (2 * (p + t + a + e))) / 10000.0 ELSE 0.0 END AS absent_rate
FROM g
