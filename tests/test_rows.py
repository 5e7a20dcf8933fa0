"""Repeating rows by a count column, against the plain construction."""

from rollcall.operators.rows import repeat_rows


def test_repeat_rows_matches_plain_repetition(spark):
    counts = [0, 1, 3, 7, 8, 9, 20, None, -2]
    df = spark.createDataFrame([(i, n, f"v{i}") for i, n in enumerate(counts)], "id int, n long, v string")
    got = sorted(tuple(r) for r in repeat_rows(df, "n", chunk=4).collect())
    want = sorted((i, n, f"v{i}") for i, n in enumerate(counts) if n is not None for _ in range(max(n, 0)))
    assert got == want


def test_repeat_rows_default_chunk_boundaries(spark):
    counts = [1023, 1024, 1025, 2500]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "id int, n long")
    got = {r["id"]: r["count"] for r in repeat_rows(df, "n").groupBy("id").count().collect()}
    assert got == dict(enumerate(counts))
