"""Column expressions shared by the cohort, feature and reporting jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(condition: Column) -> Column:
    """Number of rows in the group for which ``condition`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def rate_half_up(num: str | Column, den: str | Column, digits: int = 4) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, computed exactly; 0.0 unless ``den > 0``.

    The rounding is done in integer arithmetic, ``(2 * 10^k * num + den) div (2 * den)``,
    so a fraction lying exactly on a rounding tie always rounds up, however the
    ratio would be represented in binary floating point.
    """
    scale = 10**digits
    n, d = col(num).cast("long"), col(den).cast("long")
    a, b = n * (2 * scale) + d, d * 2
    # a - (a mod b) is a multiple of b, so the division below is exact.
    quotient = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d > 0, quotient.cast("double") / F.lit(float(scale))).otherwise(F.lit(0.0))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match recode: values in ``mapping`` are replaced, all others pass unchanged."""
    if not mapping:
        return col(c)
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col(c)), col(c))


def date_window(c: str | Column, start: date, end: date) -> Column:
    """``start <= c <= end`` with typed date literals, so the range reaches the Parquet scan."""
    return col(c).between(F.lit(start), F.lit(end))


def starts_with(c: str | Column, prefix: str) -> Column:
    """Case-sensitive, untrimmed prefix test (SQL ``LIKE 'prefix%'``); NULL stays NULL."""
    return col(c).startswith(prefix)


def successor(c: str | Column, ladder: Sequence[str]) -> Column:
    """The next entry of ``ladder`` after the value of ``c``, by exact text; NULL if none."""
    pairs = {a: b for a, b in zip(ladder[:-1], ladder[1:])}
    m = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    return F.try_element_at(m, col(c))


def bin_right_closed(c: str | Column, step: float, bins: int, upper: float, fallback: int) -> Column:
    """Bin ``k`` for ``step*(k-1) < x <= step*k``, k = 1..bins; ``fallback`` for
    ``step*bins < x <= upper`` and for NULL, NaN, ``x <= 0`` or ``x > upper``.
    """
    x = col(c)
    valid = x.isNotNull() & ~F.isnan(x) & (x > 0) & (x <= upper)
    k = F.ceil(x / F.lit(step)).cast("int")
    return F.when(valid & (k <= bins), k).otherwise(F.lit(fallback)).cast("int")


def label_bins(c: str | Column, labels: Sequence[str]) -> Column:
    """Label for bins numbered 1..len(labels); anything else gets the last label."""
    arr = F.array(*[F.lit(s) for s in labels])
    idx = col(c).cast("int")
    in_range = idx.between(1, len(labels))
    return F.when(in_range, F.element_at(arr, idx)).otherwise(F.lit(labels[-1]))


def risk_band(p: str | Column, bands: Sequence[tuple[float, str]], floor_label: str) -> Column:
    """First band whose cut ``p`` strictly exceeds, highest cut first; NaN and NULL get ``floor_label``."""
    x = col(p)
    x = F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
    expr = None
    for cut, label in bands:
        expr = F.when(x > cut, F.lit(label)) if expr is None else expr.when(x > cut, F.lit(label))
    return expr.otherwise(F.lit(floor_label)) if expr is not None else F.lit(floor_label)
