-- Latest row per (entity, day); ties by status, excused flag and warehouse id, NULLs last.
SELECT day, warehouse_id, entity_id, status, excused, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, day
                               ORDER BY loaded_at DESC, status ASC NULLS LAST, excused ASC NULLS LAST,
                                        warehouse_id ASC NULLS LAST) AS rn
  FROM daily_status) WHERE rn = 1
