-- Days are compared with the day before; the values of a stretch are those of its first day.
WITH days AS (SELECT entity_id, day, min(gender) AS gender, min(ethnicity) AS ethnicity, min(level) AS level, min(site) AS site, min(language_support) AS language_support, min(learning_support) AS learning_support, min(meal_support) AS meal_support FROM demographics GROUP BY ALL),
filled AS (SELECT entity_id, day, last_value(gender IGNORE NULLS) OVER w AS gender, last_value(ethnicity IGNORE NULLS) OVER w AS ethnicity, last_value(level IGNORE NULLS) OVER w AS level, last_value(site IGNORE NULLS) OVER w AS site, last_value(language_support IGNORE NULLS) OVER w AS language_support, last_value(learning_support IGNORE NULLS) OVER w AS learning_support, last_value(meal_support IGNORE NULLS) OVER w AS meal_support
  FROM days WINDOW w AS (PARTITION BY entity_id ORDER BY day)),
starts AS (SELECT *, lag(day) OVER w IS NULL OR (gender, ethnicity, level, site, language_support, learning_support, meal_support) IS DISTINCT FROM lag((gender, ethnicity, level, site, language_support, learning_support, meal_support)) OVER w AS starts,
    lead(day) OVER w AS next_day, lag(day) OVER w AS last_day FROM filled WINDOW w AS (PARTITION BY entity_id ORDER BY day)),
ends AS (SELECT entity_id, max(day) AS final_day FROM days GROUP BY ALL)
SELECT entity_id, day AS valid_from, CAST(lead(day) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, coalesce(lead(last_day) OVER w, final_day) AS last_seen, gender, ethnicity, level, site, language_support, learning_support, meal_support
FROM starts JOIN ends USING (entity_id) WHERE starts WINDOW w AS (PARTITION BY entity_id ORDER BY day)
