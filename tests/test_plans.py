"""Plan shape of the feature tables: no Python in the hot path, no cartesian products, pruned scans."""

import os
import re

import pytest

from rollcall.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["training_table", "scoring_table", "enriched_training_table",
                                  "daily_attendance_by_site", "daily_status_latest", "site_retention_summary"])
def test_feature_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_a_feature_table_is_one_lazy_plan(spark, data_root):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("feature plan", "jobs started while the plan is built")
    df = jobs.enriched_scoring_table(spark, os.path.join(data_root, "sf0.001"))
    started = len(tracker.getJobIdsForGroup("feature plan"))
    spark.sparkContext.setJobGroup("other", "")
    plan = _plan(df)
    assert "ExistingRDD" not in plan and plan.count("daily_status.parquet") >= 1
    assert started <= 14  # one for each table's footer


def test_repeated_load_counts_do_not_expand_the_fact_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert "Expand" not in _plan(jobs.daily_status_duplicates(spark, root))


def test_repeated_load_counts_hold_no_table_of_whole_rows(spark, data_root):
    plan = _plan(jobs.daily_status_duplicates(spark, os.path.join(data_root, "sf0.001")))
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)", plan)
    assert keys and not any("loaded_at" in k for k in keys) and plan.count("Exchange") == 1


def test_scoring_sends_only_the_model_columns_through_python(spark, data_root):
    plan = _plan(jobs.score_summary(spark, os.path.join(data_root, "sf0.001")))
    python = [line for line in plan.split("\n") if "Python" in line or "Pandas" in line]
    assert len(python) == 1 and "mean_probability(" in python[0] and "address" not in python[0]


def test_scans_are_pruned_and_filtered(spark, data_root):
    plan = _plan(jobs.attendance_profile(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2022-06-08)" in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_day_partitioned_fact_table_gives_same_rows_and_prunes(spark, data_root):
    import tempfile

    src = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="partitioned-")
    spark.read.parquet(os.path.join(src, "daily_status.parquet")).write.partitionBy("day").parquet(
        os.path.join(root, "daily_status.parquet")
    )
    got = jobs.attendance_profile(spark, root)
    want = jobs.attendance_profile(spark, src)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert "PartitionFilters: [isnotnull(day" in _plan(got)
