"""Row-level transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEAT_CHUNK = 1024


def repeat_rows(df: DataFrame, times: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row ``times`` times (none when ``times`` is NULL or below 1).

    Copies are generated in two levels: a row of count ``n`` becomes
    ``ceil(n / chunk)`` chunk rows, and each chunk row at most ``chunk`` copies,
    so no single array ever holds more than ``max(n / chunk, chunk)`` entries,
    however large one row's count is.
    """
    n = F.col(times).cast("long")
    chunks = F.when(n >= 1, F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long")))
    with_chunk = df.withColumn("_repeat_chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_repeat_chunk") * F.lit(chunk)).cast("int")
    return with_chunk.withColumn("_repeat_copy", F.explode(F.array_repeat(F.lit(True), size))).drop(
        "_repeat_chunk", "_repeat_copy"
    )
