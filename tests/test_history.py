"""Sites as of a day, stretches of demographics and absence spells, with stated answers over made-up rows."""

import datetime as dt

from rollcall import config as C
from rollcall.operators import history
from rollcall.plans import outcomes, outputs
from rollcall.sources.schemas import INPUT_SCHEMAS

D = lambda n: dt.date(2022, 1, 1) + dt.timedelta(days=n)


def people(spark, rows):
    """Demographics from ``(day, entity, site)`` and, if given, a level."""
    return spark.createDataFrame([(D(r[0]), r[1], None, None, r[3] if len(r) > 3 else None, r[2], None, None, None) for r in rows], INPUT_SCHEMAS["demographics"])


def daily(spark, rows):
    loaded = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(D(r[0]), 1, r[1], r[2], r[3] if len(r) > 3 else None, loaded + dt.timedelta(days=r[4] if len(r) > 4 else 0)) for r in rows], INPUT_SCHEMAS["daily_status"])


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_incidents_keep_the_site_of_their_day(spark):
    where = people(spark, [(0, 1, "SC-NO"), (10, 1, "SC-AL2"), (10, 1, "SC-AZ"), (20, 1, None), (30, 1, "SC-X"), (5, 2, "SC-NO")])
    found = [(1, 1, "a", D(9)), (2, 1, "b", D(10)), (2, 1, "b", D(10)), (3, 1, None, D(25)), (4, 1, "c", None), (5, 2, "d", D(4)), (6, 3, "e", D(9))]
    incidents = spark.createDataFrame(found, INPUT_SCHEMAS["incidents"])
    got = rows(history.site_at_incident(incidents, where), "incident_id", "as_of", "site")
    assert got == [(1, D(0), "SC-NO"), (2, D(10), "SC-AL"), (3, D(10), "SC-AL"), (4, None, None), (5, None, None), (6, None, None)]


def test_a_stretch_ends_where_an_attribute_changes(spark):
    snapshots = people(spark, [(0, 1, "a", "1"), (0, 1, "a", "1"), (10, 1, None, "1"), (20, 1, "b", "1"), (30, 1, "a", None), (30, 1, "c", None), (0, 2, None)])
    want = [(1, D(0), D(19), D(10), "a", "1"), (1, D(20), D(29), D(20), "b", "1"), (1, D(30), None, D(30), "a", "1"), (2, D(0), None, D(0), None, None)]
    assert rows(history.demographic_history(snapshots), "entity_id", "valid_from", "valid_to", "last_seen", "site", "level") == sorted(want, key=str)


def test_history_table_changes_only_with_new_snapshots(spark, tmp_path):
    path = str(tmp_path / "history")
    snapshots = [(20, 1, "a"), (0, 1, "b"), (0, 2, "b"), (30, 1, "c")]
    assert outputs.update_demographic_history(people(spark, snapshots[:1]), path)
    assert not outputs.update_demographic_history(people(spark, snapshots[:1] * 2), path)
    for n in (2, 3, 4):  # the second one arrives out of order
        assert outputs.update_demographic_history(people(spark, snapshots[:n]), path)
    columns = ("entity_id", "valid_from", "valid_to", "last_seen", "site")
    assert rows(spark.read.parquet(path), *columns) == rows(history.demographic_history(people(spark, snapshots)), *columns)


def test_spells_end_on_attended_days_alone(spark):
    marks = [(0, 1, "A", "False"), (1, 1, "A", "True"), (3, 1, "N/A"), (4, 1, "A", "False"), (5, 1, "T"), (6, 1, "P"), (7, 1, "A"), (9, 1, "A"), (9, 1, "P", None, 1), (10, 1, "A"), (0, 2, "P"), (20, 1, "A", "False"), (21, 1, "P")]
    spells = history.absence_spells(daily(spark, marks), {"x": C.Window(D(0), D(19)), "y": C.Window(D(20), D(30))})
    want = [("x", 1, D(0), D(4), 3, 2, D(5)), ("x", 1, D(7), D(7), 1, 0, D(9)), ("x", 1, D(10), D(10), 1, 0, None), ("y", 1, D(20), D(20), 1, 1, D(21))]
    assert rows(spells, "period", "entity_id", "first_day", "last_day", "absent_days", "unexcused_days", "back_on") == sorted(want, key=str)


def test_attended_days_that_end_no_spell_are_left_out_before_runs_are_gathered(spark):
    marks = [(n, e, "A" if n in (3, 4) else "P") for e in range(3) for n in range(10)]
    spells = history.absence_spells(daily(spark, marks), {"x": C.Window(D(0), D(19))})
    assert rows(spells, "entity_id", "first_day", "absent_days", "back_on") == [(e, D(3), 2, D(5)) for e in range(3)]
    lines = spells._jdf.queryExecution().optimizedPlan().toString().splitlines()
    gathered = next(i for i, line in enumerate(lines) if "Aggregate [period" in line)
    assert any("Filter" in line for line in lines[gathered:next(i for i, line in enumerate(lines) if "Window [" in line)])


def test_leaving_curve_counts_the_enrolled_as_staying(spark):
    # entities 1 and 2 left after 10 and 20 days, 3 is still there, 4 graduated, 5 never attended, 6 has no site
    marks = [(0, 1, "P"), (10, 1, "T"), (12, 1, "A"), (0, 2, "P"), (20, 2, "P"), (0, 3, "P"), (15, 3, "P"), (100, 3, "A"), (5, 4, "P"), (35, 4, "P"), (0, 5, "A"), (0, 6, "P")]
    where = people(spark, [*((0, i, "s", "3") for i in (1, 2, 3, 5)), (0, 4, "s", "11"), (9, 4, "t", "12")])
    got = rows(outcomes.leaving_curve(daily(spark, marks), where, D(100)), "site", "days", "at_risk", "leavers", "attending_share")
    assert got == sorted([("s", 10, 4, 1, 0.75), ("s", 20, 2, 1, 0.375), (None, 0, 1, 1, 0.0)], key=str)
