"""Jobs over a small made-up school network whose answers are written out by hand.

Each row is there for one rule: a status in another case, a day just outside a window, a repeat, a missing id.
"""

import datetime as dt
import os
from collections import defaultdict

import pytest

from rollcall.operators import enrich
from rollcall.plans import jobs
from rollcall.plans.checks import duplicate_rows
from rollcall.sources.schemas import INPUT_SCHEMAS, INPUT_TABLES
from rollcall.sources.tables import table_path

D = dt.date.fromisoformat
LOADED = dt.datetime(2022, 1, 1)

# day, warehouse id, entity, status, excused
DAILY = [
    ("2022-06-01", 10, 1, "p", None), ("2022-06-02", 10, 1, "A", None), ("2022-06-03", 10, 1, "A", "True"), ("2022-06-06", 10, 1, "A", "False"),
    ("2022-06-07", 10, 1, "T", None), ("2022-06-08", 10, 1, "P", "False"), ("2022-08-02", 10, 1, "P", None), ("2022-08-03", 10, 1, "P", None),
    ("2022-08-03", 10, 1, "P", None), ("2022-09-01", 10, 1, "P", None), ("2023-06-06", 10, 1, "P", None), ("2023-06-08", 10, 1, "P", None), ("2023-06-09", 10, 1, "P", None),
    ("2022-06-08", 20, 2, "N/A", None), ("2022-08-03", 20, 2, "P", None), ("2022-08-04", 20, 2, "P", None), ("2022-08-05", 20, 2, "P", None),
    ("2022-08-08", 20, 2, "P", None), ("2022-08-09", 20, 2, "P ", None), ("2022-08-10", 20, 2, "T", None),
    ("2021-08-02", None, 3, "A", "False"), ("2021-08-03", None, 3, "A", "False"), ("2022-06-08", None, 3, None, None),
    ("2022-01-10", 40, 4, "P", None), ("2022-05-02", 40, 4, "T", None), ("2022-05-03", 40, 4, "A", "False"), ("2022-08-03", 40, 4, "P", None), ("2022-08-03", 40, 4, "P", None),
    ("2022-09-01", 40, 4, "P", None), ("2022-09-02", 40, 4, "P", None), ("2022-09-05", 40, 4, "P", None),
    ("2023-06-06", 50, 5, "A", "True"),
]
PEOPLE = [("2022-06-08", 1, "SC-AL2"), ("2022-06-08", 1, "SC-NO"), ("2022-06-08", 3, "SC-AL"), ("2022-06-07", 2, "SC-NO"), ("2022-03-01", 4, "SC-B"), ("2022-04-01", 4, "SC-AL2"), ("2022-04-01", 4, "SC-C"), ("2022-09-01", 4, "SC-D")]
TABLES = {
    "daily_status": [(D(d), w, e, s, x, LOADED) for d, w, e, s, x in DAILY],
    "daily_status_next": [(D("2023-09-01") + dt.timedelta(days=i), 40, 4, "P", None, LOADED) for i in range(4)],
    "entities": [(10, "000000123", "Enrolled"), (20, None, None), (60, "000000456", None)],
    "entity_info": [(1, D("2021-06-22"), None), (2, D("2021-06-21"), "New"), (3, None, "New"), (9, D("2022-01-01"), None)],
    "demographics": [(D(d), e, None, None, "3", site, None, None, None) for d, e, site in PEOPLE],
    "contacts": [(1, "b street"), (1, "B street"), (1, None), (2, None), (9, "a")],
    "incidents": [(1, 1, "REPRIMAND - late", D("2022-06-08")), (2, 1, "Reprimand", D("2022-06-08")), (3, 1, "REPRIMAND", D("2021-08-02")), (4, 1, "SUSPENSION", D("2021-08-03")), (5, 1, " SUSPENSION", D("2022-01-01")), (6, 2, "SUSPENSION", None), (7, 9, "SUSPENSION", D("2022-01-01"))],
    "outlier_runs": [(10, None, dt.datetime(2022, 1, 1)), (10, True, dt.datetime(2022, 12, 31, 23, 59, 59)), (20, None, dt.datetime(2022, 5, 5)), (60, True, dt.datetime(2023, 1, 1))],
}

ANSWERS = {
    "snapshot_cohort": [(1, 10, "000000123"), (2, 20, None), (3, None, None)],
    "cohort_overlap": [("both", 1), ("first_only", 2), ("second_only", 1)],
    "attrition_label": [(1, 5, False), (2, 4, True), (3, 0, True)],
    "attendance_profile": [(10, 1, 1, 1, 1, 1, 0.5, 0.25, D("2022-06-01"), D("2022-06-08")), (None, 3, 0, 0, 1, 0, 0.0, 1.0, D("2021-08-03"), D("2021-08-03"))],
    "incident_counts": [(1, 1, 1), (2, 0, 0), (3, 0, 0)],
    "attributes_on": [(1, None, None, "3", "SC-AL", None, None, None), (1, None, None, "3", "SC-NO", None, None, None), (3, None, None, "3", "SC-AL", None, None, None)],
    "primary_address": [(1, "B street"), (2, None)],
    "outlier_flag": [(10, True), (20, False)],
    "tenure_class": [(1, D("2021-06-22"), "New"), (2, D("2021-06-21"), "Returning"), (3, None, "Returning")],
    "daily_attendance_by_site": [
        (D("2021-08-03"), "SC-AL", 1, 0, 0.0),
        *((D(f"2022-06-0{day}"), site, 1, there, float(there)) for site in ("SC-AL", "SC-NO") for day, there in ((2, 0), (3, 0), (6, 0), (7, 1), (8, 1))),
    ],
    "midyear_leavers": [
        ("first", 4, "SC-AL", D("2022-01-10"), D("2022-05-02"), 2, True), ("second", 4, "SC-D", D("2022-08-03"), D("2022-09-05"), 4, False),
        ("second", 2, None, D("2022-08-03"), D("2022-08-10"), 5, False),
    ],
}


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("network"))
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame(TABLES.get(name, []), schema).write.parquet(table_path(root, name))
    return root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_answers(spark, network, name):
    assert rows(getattr(jobs, name)(spark, network)) == sorted(ANSWERS[name], key=str)


def test_profile_lists_every_table_as_stored(spark, network, tmp_path):
    stored = {name: (len(TABLES.get(name, [])), list(INPUT_SCHEMAS[name].names)) for name in INPUT_TABLES}
    profile = lambda found: sorted((name, n, len(columns), ",".join(columns)) for name, (n, columns) in found.items())
    assert rows(jobs.profile_inputs(spark, network)) == profile(stored)
    root = str(tmp_path)
    for name in INPUT_TABLES:  # contacts has gained a column, in front, and repeats its rows
        df = spark.read.parquet(table_path(network, name))
        (df.union(df).selectExpr("'x' as note", "*") if name == "contacts" else df).write.parquet(table_path(root, name))
    assert rows(jobs.profile_inputs(spark, root)) == profile(stored | {"contacts": (10, ["note", "entity_id", "address"])})


def test_sites_of_one_table_become_other(spark):
    sites = lambda *names: spark.createDataFrame([(n,) for n in names], "site string")
    train, score = sites("a", "b", "b", None), sites("b", "c", None, "B")
    want = [("score", "B", "Other"), ("score", "b", "b"), ("score", "c", "Other"), ("score", None, None), ("train", "a", "Other"), ("train", "b", "b"), ("train", None, None)]
    assert rows(enrich.harmonize_levels(train, score)) == sorted(want, key=str)
    assert rows(enrich.site_level_difference(train, score)) == [("B", "opened", 1), ("a", "closed", 1), ("c", "opened", 1)]


def test_repeated_entities_are_counted(spark):
    found = [(1, "a", "x", 1), (1, "a", None, 2), (1, "b", None, 7), (2, "a", "x", 1), (3, None, None, None), (3, None, None, None)]
    df = spark.createDataFrame(found, "entity_id long, site string, next_site string, commute_bin int")
    assert rows(duplicate_rows(df)) == [(1, 3, 2, 1, 3), (3, 2, 0, 0, 0)]


def test_estimates_keep_their_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = spark.read.parquet(table_path(root, "daily_status")).filter("status in ('P', 'T')").select("day", "entity_id").distinct().groupBy("day").count()
    exact = {r["day"]: r["count"] for r in exact.collect()}
    got = {r.day: r.attendees for r in jobs.approx_daily_attendees(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[day] - n) <= 0.05 * n for day, n in exact.items())

    rates = defaultdict(list)
    for r in jobs.training_table(spark, root).select("site", "absent_rate").collect():
        rates[r.site].append(r.absent_rate)
    for r in jobs.absence_rate_quantiles_by_site(spark, root).collect():
        own = sorted(rates.pop(r.site))
        assert r.row_count == len(own)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            place, slack = -(-share * len(own) // 1), -(-0.01 * len(own) // 1)
            assert any(own[i - 1] == value for i in range(max(1, int(place - slack)), min(len(own), int(place + slack)) + 1))
    assert not rates
