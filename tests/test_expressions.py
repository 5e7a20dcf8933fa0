"""Edge cases of the shared column expressions."""

import pytest

from rollcall import config as C
from rollcall.functions.expressions import bin_right_closed, label_bins, rate_half_up, recode, risk_band, successor


def test_rate_rounds_ties_up_exactly(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (0, 0), (5, 0), (1, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(rate_half_up("n", "d")).collect()]
    assert got == [0.0713, 0.125, 0.0, 0.0, 0.3333, 0.6667]


@pytest.mark.parametrize(
    "t, expected",
    [(600.0, 1), (600.5, 2), (0.1, 1), (3600.0, 6), (3600.1, 7), (1e9, 7), (1e9 + 1, 7), (0.0, 7), (-5.0, 7),
     (None, 7), (float("nan"), 7)],
)
def test_commute_bins_are_right_closed(spark, t, expected):
    df = spark.createDataFrame([(t,)], "t double")
    b = bin_right_closed("t", C.COMMUTE_STEP_SECONDS, C.COMMUTE_BINS, C.COMMUTE_MAX_SECONDS, C.COMMUTE_FALLBACK_BIN)
    assert df.select(b).first()[0] == expected


def test_bin_labels(spark):
    df = spark.createDataFrame([(1,), (6,), (7,), (0,), (None,)], "b int")
    got = [r[0] for r in df.select(label_bins("b", C.COMMUTE_LABELS)).collect()]
    assert got == ["0-10 min", "50-60 min", ">60 min", ">60 min", ">60 min"]


def test_risk_bands_use_strict_cuts_and_treat_nan_as_missing(spark):
    values = [0.2, 0.2000001, 0.8, 0.81, None, float("nan"), 0.0, 0.6]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(risk_band("p", C.RISK_BANDS, C.RISK_FLOOR_BAND)).collect()]
    assert got == ["0-20%", "20-40%", "60-80%", ">80%", "0-20%", "0-20%", "0-20%", "40-60%"]


def test_recode_and_successor(spark):
    df = spark.createDataFrame([("SC-AL2",), ("SC-AL",), (" SC-AL2",), (None,)], "s string")
    assert [r[0] for r in df.select(recode("s", C.SITE_MERGERS)).collect()] == ["SC-AL", "SC-AL", " SC-AL2", None]
    lv = spark.createDataFrame([("K",), ("11",), ("12",), ("G",), ("k",), (None,)], "l string")
    got = [r[0] for r in lv.select(successor("l", C.LEVEL_LADDER)).collect()]
    assert got == ["1", "12", "G", None, None, None]


def test_prefix_match_is_case_sensitive(spark):
    from rollcall.operators.quality import incident_category

    df = spark.createDataFrame([("REPRIMAND - x",), ("Reprimand - verbal",), (" SUSPENSION",), ("SUSPENSION",),
                                (None,)], "kind string")
    got = [r[0] for r in df.select(incident_category()).collect()]
    assert got == ["reprimand", None, None, "suspension", None]
