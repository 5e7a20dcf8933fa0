-- One outlier flag per warehouse id from the runs of 2022.
SELECT warehouse_id, bool_or(coalesce(is_outlier, false)) AS outlier
FROM outlier_runs WHERE year(run_at) = 2022 GROUP BY warehouse_id
