"""Schema validation, commute loading, quarter selection and workbook reading."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest

from rollcall.sources.reports import quarter_tag
from rollcall.sources.tables import SchemaError, load_commutes, read_commutes_csv, validate_schema
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.sources.workbooks import read_area_workbooks


def test_missing_or_mistyped_column_fails(spark):
    bad = spark.createDataFrame([(1, "x")], "entity_id long, transit_seconds string")
    with pytest.raises(SchemaError, match="transit_seconds"):
        validate_schema(bad, INPUT_SCHEMAS["commutes"], "commutes")
    with pytest.raises(SchemaError, match="walking_seconds"):
        validate_schema(spark.createDataFrame([(1, 1.0)], "entity_id long, transit_seconds double"),
                        INPUT_SCHEMAS["commutes"], "commutes")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_commutes_nan_becomes_null_and_null_ids_are_set_aside(spark):
    rows = [(1, float("nan"), 300.0), (1, 600.0, float("nan")), (None, 1.0, 2.0), (2, -1.0, None)]
    raw = spark.createDataFrame(rows, INPUT_SCHEMAS["commutes"])
    loaded, quarantined = load_commutes(raw)
    assert _sorted(tuple(r) for r in loaded.collect()) == [(1, 600.0, None), (1, None, 300.0), (2, -1.0, None)]
    assert [tuple(r) for r in quarantined.collect()] == [(None, 1.0, 2.0)]


def test_commutes_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="commutes-")
    path = os.path.join(folder, "commutes.csv")
    with open(path, "w") as fh:
        fh.write("entity_id,transit_seconds,walking_seconds\n1,600,\n2,NaN,120.5\n")
    loaded, _ = load_commutes(read_commutes_csv(spark, path))
    assert _sorted(tuple(r) for r in loaded.collect()) == [(1, 600.0, None), (2, None, 120.5)]


@pytest.mark.parametrize("day, tag", [(dt.date(2023, 5, 15), "2q-2023"), (dt.date(2023, 1, 1), "1q-2023"),
                                      (dt.date(2022, 12, 31), "4q-2022"), (dt.date(2022, 7, 1), "3q-2022")])
def test_quarter_tag(day, tag):
    assert quarter_tag(day) == tag


def _workbook(rows, shared=True):
    """A minimal workbook with a header row; strings as shared strings or inline."""
    strings, cells = [], []
    for r, row in enumerate(rows, start=1):
        out = []
        for c, v in zip("AB", row):
            if v is None:
                continue
            if isinstance(v, str):
                if shared:
                    strings.append(v)
                    out.append(f'<c r="{c}{r}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    out.append(f'<c r="{c}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                out.append(f'<c r="{c}{r}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
        if shared:
            sis = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sis}</sst>")
    return buf.getvalue()


def test_workbooks_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    with open(os.path.join(folder, "1q-2023.xlsx"), "wb") as fh:
        fh.write(_workbook([("Intervention Type", "Pct"), ("Assault", 5), ("Wellbeing Call", None), (None, 7)]))
    with open(os.path.join(folder, "2q-2023.xlsx"), "wb") as fh:
        fh.write(_workbook([("Pct", "Intervention Type"), (9, "Theft")], shared=False))
    got = {tuple(r) for r in read_area_workbooks(spark, folder).collect()}
    assert got == {("1q-2023", "Assault", 5), ("1q-2023", "Wellbeing Call", None), ("1q-2023", None, 7),
                   ("2q-2023", "Theft", 9)}


def test_sql_file_runs_with_named_parameters(spark, data_root):
    from rollcall.plans import jobs
    from rollcall.sources.tables import Inputs, run_sql_file

    root = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="sqlfile-")
    path = os.path.join(folder, "cohort.sql")
    with open(path, "w") as fh:
        fh.write(
            "SELECT c.entity_id, c.warehouse_id, e.external_id\n"
            "FROM (SELECT DISTINCT entity_id, warehouse_id FROM daily_status WHERE day = :snapshot) c\n"
            "LEFT JOIN entities e ON e.warehouse_id = c.warehouse_id\n"
        )
    got = run_sql_file(spark, path, Inputs(spark, root), {"snapshot": dt.date(2022, 6, 8)})
    want = jobs.snapshot_cohort(spark, root)
    assert got.count() > 0
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_sorted_csv_sink_keeps_every_row(spark):
    from rollcall.sources.tables import write_csv

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string").repartition(3)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, out, sort_by=["k"])
    back = spark.read.option("header", True).csv(out)
    assert sorted(back.collect()) == sorted(spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "k string, v string").collect())
