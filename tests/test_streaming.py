"""The streaming attendance profile equals the batch result, across batches and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.operators.quality import daily_status_latest
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.streaming.attendance import run_attendance_stream

START, END = C.SCORE_PERIOD.attendance.start, C.SCORE_PERIOD.attendance.end


def _batch_counts(daily):
    latest = daily_status_latest(daily).filter(F.col("day").between(F.lit(START), F.lit(END)))
    s, e = F.col("status"), F.col("excused")
    return {
        r[0]: tuple(r[1:])
        for r in latest.groupBy("entity_id").agg(
            F.count_if(s == "P"), F.count_if(s == "T"), F.count_if((s == "A") & (e == "False")),
            F.count_if((s == "A") & (e == "True")),
        ).collect()
    }


def _stream_counts(df):
    return {r.entity_id: (r.present_days, r.tardy_days, r.absent_days, r.excused_days) for r in df.collect()}


def test_corrections_in_later_batches_replace_rows(spark):
    d = dt.date(2022, 9, 1)
    t = [dt.datetime(2022, 9, 1, 8) + dt.timedelta(days=i) for i in range(4)]
    # Made-up loads arriving in four files: a first load, a correction, a late day and an older re-load.
    loads = [
        [(d, 1, 1, "A", "False", t[0]), (d, 2, 2, "P", None, t[0]), (d, 3, 3, "N/A", None, t[0])],
        [(d, 1, 1, "P", None, t[1]), (d + dt.timedelta(days=1), 2, 2, "T", None, t[1])],
        [(d - dt.timedelta(days=40), 1, 1, "A", "True", t[2]), (d, 2, 2, "A", "True", t[2])],
        [(d, 1, 1, "A", "False", t[0]), (dt.date(2021, 9, 1), 4, 4, "P", None, t[3])],
    ]
    src = tempfile.mkdtemp(prefix="loads-")
    state = os.path.join(spark.conf.get("spark.checkpoint.dir"), "stream-test")
    all_rows = []
    table = None
    for i, rows in enumerate(loads):
        all_rows += rows
        spark.createDataFrame(rows, INPUT_SCHEMAS["daily_status"]).coalesce(1).write.parquet(
            os.path.join(src, f"load={i}")
        )
        # Each run resumes from the checkpoint and sees only the new file.
        table, _ = run_attendance_stream(spark, src, state, START, END, glob="*.parquet")
    got = _stream_counts(table.result())
    expected = _batch_counts(spark.createDataFrame(all_rows, INPUT_SCHEMAS["daily_status"]))
    assert got == expected
    assert got[1] == (1, 0, 0, 0)
    assert got[2] == (0, 1, 0, 1)
    assert got[3] == (0, 0, 0, 0)
    assert 4 not in got


def test_replayed_batch_is_not_counted_twice(spark):
    from rollcall.streaming.attendance import RunningProfile

    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "replay-test")
    table = RunningProfile(spark, root)
    deltas = spark.createDataFrame([(1, 1, 1, 0, 0, 0)], "entity_id long, d_rows long, d_present long, "
                                   "d_tardy long, d_absent long, d_excused long")
    table.apply(deltas, 0)
    table.apply(deltas, 1)
    table.apply(deltas, 1)
    assert _stream_counts(table.result()) == {1: (2, 0, 0, 0)}


def test_interrupted_version_and_empty_batch(spark):
    from rollcall.streaming.attendance import RunningProfile

    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "interrupted-test")
    table = RunningProfile(spark, root)
    schema = "entity_id long, d_rows long, d_present long, d_tardy long, d_absent long, d_excused long"
    one = spark.createDataFrame([(1, 1, 0, 1, 0, 0)], schema)
    table.apply(one, 0)
    table.apply(one, 1)
    # A write of version 2 that never committed leaves only Spark's temporary folder behind.
    os.makedirs(os.path.join(root, "v=2", "_temporary", "0"))
    assert table.versions() == [0, 1]
    table.apply(one, 2)
    table.apply(spark.createDataFrame([], schema), 3)
    assert table.versions() == [0, 1, 2, 3]
    assert _stream_counts(table.result()) == {1: (0, 3, 0, 0)}


def test_a_table_stored_as_a_folder_gives_the_same_rows(spark, data_root, tmp_path):
    from rollcall.sources.tables import table_path
    from rollcall.streaming import jobs

    source = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "tables")
    spark.read.parquet(table_path(source, "daily_status")).repartition(3).write.parquet(table_path(root, "daily_status"))
    want = sorted(map(tuple, jobs.attendance_stream_profile(spark, source).collect()))
    assert want and sorted(map(tuple, jobs.attendance_stream_profile(spark, root).collect())) == want


def test_alerts_come_and_go_with_corrections(spark, tmp_path):
    from rollcall.sources.tables import table_path
    from rollcall.streaming.alerts import attendance_alerts

    first, root, state = dt.date(2022, 9, 1), str(tmp_path / "tables"), str(tmp_path / "state")
    people = spark.createDataFrame([(first, e, None, None, None, "s" if e < 200 else None, None, None, None) for e in range(220)], INPUT_SCHEMAS["demographics"])
    loaded = dt.datetime(2022, 12, 1)
    # made up: 200 entities, of whom a tenth are absent each day, and half on the 22nd day; a nearly empty day does not count
    mark = lambda e, day: "A" if (e + day) % 10 == 0 or day == 21 and e % 2 else "P"
    days = [[(first + dt.timedelta(days=day), e, e, mark(e, day), None, loaded) for e in range(3 if day == 5 else 220)] for day in range(23)]
    found = []
    corrected = [(first + dt.timedelta(days=21), e, e, "P", None, loaded + dt.timedelta(days=1)) for e in range(0, 200) if e % 2]
    for rows in (sum(days[:21], []), days[22], days[21], days[21], corrected):
        spark.createDataFrame(rows, INPUT_SCHEMAS["daily_status"]).coalesce(1).write.mode("append").parquet(table_path(root, "daily_status"))
        found.append([(r.site, r.day, r.marked, r.attended, r.usual_share) for r in attendance_alerts(spark, root, state, people).collect()])
    absent = sum(mark(e, 21) == "A" for e in range(200))
    assert found[0] == found[1] == found[4] == []
    assert found[2] == found[3] == [("s", first + dt.timedelta(days=21), 200, 200 - absent, 0.9)]


def test_only_days_that_change_a_count_look_for_their_site(spark, tmp_path, monkeypatch):
    from rollcall.streaming import alerts

    day, looked_up, with_site = dt.date(2022, 9, 1), [], alerts.with_site
    monkeypatch.setattr(alerts, "with_site", lambda rows, people: looked_up.extend(map(tuple, rows.collect())) or with_site(rows, people))
    people = spark.createDataFrame([(day, e, None, None, None, "s" if e < 5 else None, None, None, None) for e in range(7)], INPUT_SCHEMAS["demographics"])
    # made up: the status of each entity now and before; 0 and 6 are new, 6 has no site
    statuses = [("P", None), ("T", "P"), ("A", "P"), (None, None), ("N/A", "P"), ("A", "A"), ("P", None)]
    changed = spark.createDataFrame([(e, day, (new,), old and (old,)) for e, (new, old) in enumerate(statuses)],
                                    "entity_id long, day date, new struct<status: string>, old struct<status: string>")
    table = alerts.SiteDays(spark, str(tmp_path / "state"), people)
    table.count(changed, 0)
    assert sorted(looked_up) == [(0, day, 1, 1), (2, day, 0, -1), (4, day, -1, -1), (6, day, 1, 1)]
    assert [tuple(r) for r in table.read().select("site", "day", "marked", "attended").collect()] == [("s", day, 0, -1)]


def test_equal_load_times_in_later_batches_go_to_the_smallest_known_status(spark, tmp_path):
    d, t = dt.date(2022, 9, 1), dt.datetime(2022, 9, 2)
    # Made-up loads of one time for three entities, one row repeated, and a load without rows.
    loads = [
        [(d, 1, 1, "P", None, t), (d, None, 2, None, None, t), (d, 3, 3, "A", None, t), (d, 3, 3, "A", None, t)],
        [(d, 1, 1, "A", "True", t), (d, 2, 2, "T", None, t), (d, 4, 3, "A", "False", t)],
        [],
        [(d, 1, 1, None, None, t), (d, 2, 2, "T", None, t), (d, None, 3, "A", "True", t)],
    ]
    source, state = str(tmp_path / "loads"), str(tmp_path / "state")
    for rows in loads:
        spark.createDataFrame(rows, INPUT_SCHEMAS["daily_status"]).coalesce(1).write.mode("append").parquet(source)
        table, _ = run_attendance_stream(spark, source, state, START, END)
    got = _stream_counts(table.result())
    assert got == _batch_counts(spark.createDataFrame(sum(loads, []), INPUT_SCHEMAS["daily_status"]))
    assert got == {1: (0, 0, 0, 1), 2: (0, 1, 0, 0), 3: (0, 0, 1, 0)}


def test_kept_rows_of_a_batch_are_written_by_day_without_another_sort(spark):
    d, t = dt.date(2022, 9, 1), dt.datetime(2022, 9, 2)
    rows = [(d + dt.timedelta(days=i % 7), i, i, "P", None, t) for i in range(50)]
    kept = daily_status_latest(spark.createDataFrame(rows, INPUT_SCHEMAS["daily_status"])).persist()
    kept.count()
    plan = kept.sortWithinPartitions("day")._jdf.queryExecution().executedPlan().toString()
    kept.unpersist()
    assert "Sort" not in plan.split("InMemoryRelation")[0]
