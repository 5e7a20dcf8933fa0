"""Merging repeated loads of the daily fact table."""

import datetime as dt

from rollcall.operators.quality import daily_status_duplicates, daily_status_latest

SCHEMA = "day date, warehouse_id long, entity_id long, status string, excused string, loaded_at timestamp_ntz"
D1, D2 = dt.date(2022, 9, 1), dt.date(2022, 9, 2)
T1, T2 = dt.datetime(2022, 9, 1, 8), dt.datetime(2022, 9, 20, 8)

# Made-up loads: a re-load (exact copy), a later correction, ties on loaded_at and NULLs.
ROWS = [
    (D1, 10, 1, "A", "True", T1),
    (D1, 10, 1, "A", "True", T1),
    (D1, 10, 1, "P", None, T2),
    (D2, 10, 1, None, None, T1),
    (D2, 10, 1, "T", None, T1),
    (D2, None, 1, "T", None, T1),
    (D1, 20, 2, "A", None, T1),
    (D1, 20, 2, "A", "False", T1),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_row_per_entity_and_day(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = _rows(daily_status_latest(df))
    assert got == sorted([
        (D1, 10, 1, "P", None, T2),
        (D2, 10, 1, "T", None, T1),
        (D1, 20, 2, "A", "False", T1),
    ])


def test_latest_is_idempotent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = daily_status_latest(df)
    assert _rows(daily_status_latest(once)) == _rows(once)
    assert _rows(daily_status_latest(df.unionByName(once))) == _rows(once)


def test_latest_independent_of_partitioning(spark):
    df = spark.createDataFrame(ROWS * 3, SCHEMA)
    assert _rows(daily_status_latest(df.repartition(1))) == _rows(daily_status_latest(df.repartition(7)))


def test_duplicates_separate_copies_from_corrections(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.entity_id, r.day): (r.row_count, r.distinct_rows, r.statuses) for r in daily_status_duplicates(df).collect()}
    assert got == {(1, D1): (3, 2, 2), (1, D2): (3, 3, 1), (2, D1): (2, 2, 1)}


def test_copies_with_nulls_count_as_one_row(spark):
    # Made-up loads: copies with NULLs, rows that differ only in a NULL, and a day with one row.
    rows = [(D1, None, 1, None, None, T1)] * 3 + [(D1, None, 1, "A", None, T1), (D1, None, 1, "A", "True", T1), (D1, 5, 1, "A", None, T1)]
    df = spark.createDataFrame([*rows, (D2, None, 1, None, None, T1)], SCHEMA).repartition(3)
    assert _rows(daily_status_duplicates(df)) == [(1, D1, 6, 4, 1)]


def test_the_later_load_wins_whatever_the_session_zone(spark):
    from rollcall.operators.quality import daily_status_latest

    # Made-up loads around a clock change: 02:30 does not exist in this zone on that day.
    rows = spark.sql("""select date'2023-03-10' as day, 1L as warehouse_id, 1L as entity_id, s as status, null as excused,
        cast(t as timestamp_ntz) as loaded_at from values ('A', '2023-03-12 02:30:00'), ('P', '2023-03-12 03:15:00.5'),
        ('T', '2023-03-12 03:15:00.25') as v(s, t)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.status for r in daily_status_latest(rows).collect()] == ["P"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
