"""Outcome checks against plain computations, and the jobs that write tables."""

import datetime as dt
import os

import pytest

from rollcall.plans import jobs, outcomes, outputs
from rollcall.sources.tables import Inputs

# Made-up risks and outcomes.
ROWS = [(1, 0.9, True, "f"), (2, 0.9, False, "f"), (3, 0.2, False, None), (4, 0.6, True, "m"), (5, None, True, "m"), (6, 0.1, False, "m")]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "entity_id long, predicted_prob double, not_returned boolean, gender string")


def test_outcome_check_matches_all_pairs(spark):
    row = outcomes.risk_outcome_check(labelled(spark, ROWS)).first()
    scored = [(p, y) for _, p, y, _ in ROWS if p is not None]
    pairs = [(p > q) + 0.5 * (p == q) for p, y in scored if y for q, z in scored if not z]
    assert (row.row_count, row.scored, row.not_returned, row.not_returned_share) == (6, 5, 2, 0.4)
    assert row.auc == pytest.approx(sum(pairs) / len(pairs))
    assert row.brier == pytest.approx(sum((p - y) ** 2 for p, y in scored) / 5)
    empty = outcomes.risk_outcome_check(labelled(spark, ROWS[4:5])).first()
    assert (empty.row_count, empty.scored, empty.not_returned, empty.auc, empty.brier) == (1, 0, 0, None, None)


def test_fairness_check_counts_every_segment(spark):
    rows = {r.segment: r for r in outcomes.risk_fairness_check(labelled(spark, ROWS), ("gender",)).collect()}
    assert {s: (r.row_count, r.not_returned) for s, r in rows.items()} == {"f": (2, 1), None: (1, 0), "m": (2, 1)}
    assert (rows["m"].mean_prob_left, rows["m"].mean_prob_returned, rows[None].mean_prob_left) == (0.6, 0.1, None)


def test_retraining_rows_of_the_first_period_are_the_training_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = jobs.retraining_table(spark, root)
    first = rows.filter("period = 'first'").drop("period", "area_incidents")
    want = jobs.enriched_training_table(spark, root)
    assert rows.columns == ["period", *want.columns]
    assert first.exceptAll(want.drop("area_incidents")).count() == 0 and first.count() == want.count()
    second = rows.filter("period = 'second'")
    back = {r.entity_id: r.returned for r in _tracker(spark, root).collect()}
    assert second.count() and all(back[r.entity_id] != r.attrited for r in second.select("entity_id", "attrited").collect())


def _tracker(spark, root):
    from rollcall.streaming import jobs as stream_jobs

    return stream_jobs.return_tracker(spark, root)


def test_merging_loads_twice_gives_the_same_table(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    daily, path = Inputs(spark, root)["daily_status"], str(tmp_path / "daily")
    want = sorted(map(str, jobs.daily_status_latest(spark, root).collect()))
    half = daily.filter("day < '2022-09-01' or entity_id % 2 = 0")
    for loads in (half, daily, half):
        outputs.merge_daily_status(spark, loads, path)
    columns = daily.columns
    assert sorted(map(str, spark.read.schema(daily.schema).parquet(path).select(columns).collect())) == want


def test_written_tables_round_trip(spark, data_root, tmp_path):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    report = outputs.write_feature_tables(inputs, str(tmp_path)).collect()
    assert len(report) == 12
    assert spark.read.parquet(str(tmp_path / "training_table")).count() == jobs.training_table(spark, inputs.root).count()
    # made-up commutes, one of them without an entity
    raw = spark.createDataFrame([(1, float("nan"), 5.0), (None, 1.0, 2.0)], "entity_id long, transit_seconds double, walking_seconds double")
    outputs.write_commutes(raw, str(tmp_path / "commutes"), str(tmp_path / "aside"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "commutes")).collect()] == [(1, None, 5.0)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "aside")).collect()] == [(None, 1.0, 2.0)]


def test_returns_do_not_depend_on_the_batches(spark, data_root, tmp_path):
    from rollcall.sources.tables import table_path
    from rollcall.streaming.returns import track_returns

    source = os.path.join(data_root, "sf0.001")
    want = sorted(map(str, _tracker(spark, source).collect()))
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    cohort = Inputs(spark, source)["daily_status"].filter("day = '2023-06-06'")
    rows = Inputs(spark, source)["daily_status_next"]
    for part in ("entity_id % 3 = 0", "entity_id % 3 <> 0"):  # the second call resumes where the first one stopped
        rows.filter(part).repartition(3).write.mode("append").parquet(table_path(root, "daily_status_next"))
        got = track_returns(spark, root, state, cohort, files_per_batch=2)
    assert sorted(map(str, got.collect())) == want


def test_returns_are_right_after_every_batch(spark, tmp_path):
    from rollcall.streaming.returns import ReturnTable

    day = lambda n: dt.date(2023, 9, n)
    table = ReturnTable(spark, str(tmp_path))
    table.start(spark.createDataFrame([(1,), (1,), (2,), (3,)], "entity_id long"))
    rows = lambda: sorted(map(tuple, table.result().collect()))
    still_away = [(2, 0, False, None, None), (3, 0, False, None, None)]
    assert rows() == [(1, 0, False, None, None), *still_away]
    # made-up present rows: entity 9 is not in the cohort, and the third batch brings a late day
    batches = [[(1, 5), (1, 6), (1, 6), (9, 5)], [(1, 8), (1, 9), (1, 9)], [(1, 2)], []]
    want = [(1, 3, False, None, day(6)), (1, 6, True, day(9), day(9)), (1, 7, True, day(8), day(9)), (1, 7, True, day(8), day(9))]
    for i, (batch, row) in enumerate(zip(batches, want)):
        present = spark.createDataFrame([(e, day(d)) for e, d in batch], "entity_id long, day date")
        table.add(present, i)
        assert rows() == [row, *still_away]
        table.add(present, i)  # the batch runs again after a stop
        assert rows() == [row, *still_away]


def test_recalibration_follows_the_shares_that_left(spark):
    from rollcall.plans.calibration import non_decreasing, recalibrated, reliability_table

    assert non_decreasing([0.1, 0.4, 0.2, 0.5], [1, 1, 3, 1]) == pytest.approx([0.1, 0.25, 0.25, 0.5])
    # made-up scores: 0.3 three times, so that the first three tenths have 1, 1 and 3 rows
    scores = [(0.1, False), (0.2, True), (0.3, False), (0.3, False), (0.3, True), (0.6, False), (0.7, True), (0.8, True), (0.9, True), (0.95, True), (None, True)]
    table = reliability_table(spark.createDataFrame(scores, "predicted_prob double, not_returned boolean")).collect()
    assert [(r.tenth, r.row_count) for r in table] == [(0, 1), (1, 1), (2, 3), (5, 1), (6, 1), (7, 1), (8, 1), (9, 1)]
    assert [r.corrected_share for r in table] == pytest.approx([0, 0.4, 0.4, 0.4, 1, 1, 1, 1])
    risks = [0.0, 0.05, 0.15, 0.25, 0.65, 0.97, 1.0, None]
    got = recalibrated(spark.createDataFrame([(r,) for r in risks], "predicted_prob double"), spark.createDataFrame(table)).collect()
    assert [r.calibrated_prob for r in got[:7]] == pytest.approx([0, 0, 0.2, 0.4, 0.7, 1, 1]) and got[7].calibrated_prob is None
    assert [r.calibrated_risk for r in got] == ["0-20%", "0-20%", "0-20%", "20-40%", "60-80%", ">80%", ">80%", "0-20%"]
