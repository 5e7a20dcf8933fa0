-- An absent day starts a spell if the entity's last marked day before it was attended, or there is none.
WITH periods(period, start_day, end_day) AS (VALUES ('first', DATE '2021-08-03', DATE '2022-06-08'), ('second', DATE '2022-08-03', DATE '2023-06-06')),
latest AS (
  SELECT * FROM daily_status
  QUALIFY row_number() OVER (PARTITION BY entity_id, day ORDER BY loaded_at DESC, status NULLS LAST, excused NULLS LAST, warehouse_id NULLS LAST) = 1),
marked AS (SELECT period, entity_id, day, status, excused FROM latest JOIN periods ON day BETWEEN start_day AND end_day WHERE status IN ('P', 'T', 'A')),
starts AS (SELECT *, status = 'A' AND coalesce(lag(status) OVER (PARTITION BY period, entity_id ORDER BY day), 'P') <> 'A' AS starts FROM marked),
spells AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY period, entity_id ORDER BY day) AS spell FROM starts)
SELECT period, entity_id, min(day) FILTER (status = 'A') AS first_day, max(day) FILTER (status = 'A') AS last_day, count(*) FILTER (status = 'A') AS absent_days,
       count(*) FILTER (status = 'A' AND excused = 'False') AS unexcused_days, min(day) FILTER (status <> 'A') AS back_on
FROM spells WHERE spell > 0 GROUP BY period, entity_id, spell
