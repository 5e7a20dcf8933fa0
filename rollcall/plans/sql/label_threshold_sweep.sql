-- Share of the first-period cohort below each minimum of present days from 1 to 10.
WITH cohort AS (SELECT DISTINCT entity_id FROM daily_status WHERE day = DATE '2022-06-08'),
present AS (SELECT entity_id, count(*) AS n FROM daily_status
            WHERE day BETWEEN DATE '2022-08-03' AND DATE '2023-06-08' AND status = 'P' GROUP BY entity_id),
pd AS (SELECT coalesce(n, 0) AS n FROM cohort LEFT JOIN present USING (entity_id))
SELECT CAST(m AS INTEGER) AS min_days, (SELECT count(*) FROM pd) AS cohort,
       (SELECT count(*) FROM pd WHERE n < m) AS not_returned,
       (SELECT count(*) FROM pd WHERE n < m) / (SELECT count(*) FROM pd) AS share
FROM range(1, 11) t(m)
