"""Reading folders of spreadsheet workbooks (Office Open XML, ``.xlsx``) as one table.

Each workbook is read whole by one task (the zip container cannot be split),
and many workbooks are read in parallel. Only the first sheet is read; its
first row is the header. Cells may hold shared or inline strings, numbers,
booleans or nothing; formulas are read through their cached values.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def read_first_sheet(content: bytes) -> list[list]:
    """Rows of the first sheet as lists of Python values (str, float, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, object] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _column_index(ref) if ref else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                values[idx] = "".join(t.text or "" for t in is_.iter(f"{{{_NS['m']}}}t")) if is_ is not None else None
            elif v is None or v.text is None:
                values[idx] = None
            elif kind == "s":
                values[idx] = shared[int(v.text)]
            elif kind == "b":
                values[idx] = v.text.strip() == "1"
            elif kind in ("str", "e"):
                values[idx] = v.text
            else:
                values[idx] = float(v.text)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _stem(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[: -len(".xlsx")] if name.lower().endswith(".xlsx") else name


def parse_workbooks(files: DataFrame, columns: dict[str, str], schema: T.StructType, tag: str = "report") -> DataFrame:
    """Parse workbooks given as rows of ``path`` and ``content``: first sheet, header row, one output row per data row.

    ``columns`` maps header names to output column names; ``schema`` gives the
    output types (``tag`` first, filled with the workbook's file name without
    extension). Missing headers are an error.
    """
    out_names = [f.name for f in schema.fields]
    numeric = {f.name for f in schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [str(h).strip() if h is not None else None for h in rows[0]]
                missing = [h for h in columns if h not in header]
                if missing:
                    raise ValueError(f"{path}: missing header(s) {missing}")
                pos = {columns[h]: header.index(h) for h in columns}
                records = []
                for r in rows[1:]:
                    rec = {tag: _stem(path)}
                    for name, i in pos.items():
                        v = r[i] if i < len(r) else None
                        if name in numeric and isinstance(v, str):
                            v = float(v) if v.strip() else None
                        rec[name] = v
                    records.append(rec)
                frame = pd.DataFrame(records, columns=out_names)
                for name in numeric:
                    frame[name] = pd.to_numeric(frame[name], errors="coerce")
                yield frame

    parsed = files.select("path", "content").mapInPandas(run, T.StructType([T.StructField(n, T.DoubleType() if n in numeric else T.StringType())
                                                  for n in out_names]))
    return parsed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of every ``*.xlsx`` in ``folder``, on any storage that Spark reads."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")


AREA_WORKBOOK_COLUMNS = {"Intervention Type": "kind", "Pct": "area"}
AREA_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("kind", T.StringType()),
                            T.StructField("area", T.IntegerType())])


def parse_area_workbooks(files: DataFrame, columns: dict[str, str] = AREA_WORKBOOK_COLUMNS) -> DataFrame:
    """Quarterly area incident workbooks as ``(report, kind, area)``.

    Each is named by its report tag; a large report may be spread over several, in different folders.
    """
    return parse_workbooks(files, columns, AREA_SCHEMA)


def read_area_workbooks(spark: SparkSession, folder: str, columns: dict[str, str] = AREA_WORKBOOK_COLUMNS
                        ) -> DataFrame:
    """The area incident workbooks in ``folder``, see :func:`parse_area_workbooks`."""
    return parse_area_workbooks(workbook_files(spark, folder), columns)
