-- Each school day against the 20 of its site before it.
WITH latest AS (
  SELECT * FROM daily_status WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-06'
  QUALIFY row_number() OVER (PARTITION BY entity_id, day ORDER BY loaded_at DESC, status NULLS LAST, excused NULLS LAST, warehouse_id NULLS LAST) = 1),
seen AS (SELECT entity_id, day, min(CASE site WHEN 'SC-AL2' THEN 'SC-AL' ELSE site END) AS site FROM demographics WHERE site IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT site, l.day, count(*) AS marked, count(*) FILTER (status <> 'A') AS attended
  FROM latest l ASOF JOIN seen s ON l.entity_id = s.entity_id AND l.day >= s.day WHERE status IN ('P', 'T', 'A') GROUP BY ALL),
school AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY day) AS n FROM counts c WHERE marked >= 0.5 * (SELECT max(marked) FROM counts m WHERE m.site = c.site)),
rated AS (
  SELECT s.site, s.day, s.marked, s.attended, s.attended / s.marked AS attended_share, sum(b.attended) / sum(b.marked) AS usual_share
  FROM school s JOIN school b ON b.site = s.site AND b.n BETWEEN s.n - 20 AND s.n - 1 WHERE s.n > 20 GROUP BY ALL)
SELECT * FROM rated WHERE attended_share < usual_share - 3 * sqrt(usual_share * (1 - usual_share) / marked)
