"""Report operators checked against plain pandas on rows built here."""

import math

import pandas as pd

from rollcall.operators.reports import calibration_table


def test_calibration_bins_against_pandas(spark):
    # Made-up scores: bin edges, p = 0 and 1, NaN and NULL probabilities, NULL outcomes.
    rows = [(0.0, 0), (0.05, 1), (0.1, 0), (0.1, 1), (0.19999, 1), (0.5, 0), (0.95, 1), (1.0, 1),
            (float("nan"), 1), (None, 0), (0.3, None), (0.35, 1), (0.35, 1)]
    df = spark.createDataFrame(rows, "predicted_prob double, y int")
    got = {r.bin: r for r in calibration_table(df).collect()}

    pdf = pd.DataFrame(rows, columns=["p", "y"]).dropna()
    pdf["bin"] = [min(math.floor(p * 10), 9) for p in pdf["p"]]
    want = pdf.groupby("bin").agg(rows=("y", "size"), mean_predicted=("p", "mean"), observed_rate=("y", "mean"))
    assert set(got) == set(want.index)
    for b, w in want.iterrows():
        r = got[b]
        assert r.rows == w["rows"]
        assert abs(r.mean_predicted - w["mean_predicted"]) < 1e-12
        assert abs(r.observed_rate - w["observed_rate"]) < 1e-12
        assert abs(r.low - b / 10) < 1e-12 and abs(r.high - (b + 1) / 10) < 1e-12
