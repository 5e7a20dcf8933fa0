"""Reading, validating, profiling and writing the input and output tables.

Inputs live as one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``). Reads are lazy: Catalyst prunes the columns and
pushes the filters of every downstream job into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.schemas import INPUT_SCHEMAS, INPUT_TABLES, REQUIRED_COLUMNS


class SchemaError(ValueError):
    """An input is missing a declared column or stores it with another type."""


def validate_schema(df: DataFrame, expected: T.StructType, name: str = "input") -> DataFrame:
    """Check ``df`` against ``expected`` and return it with exactly those columns, in order.

    Extra columns are dropped; a missing column or a type mismatch raises
    :class:`SchemaError`. Nullability is not compared: every column may hold NULL.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in expected.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` and validate it against its declared schema."""
    return validate_schema(spark.read.parquet(table_path(root, name)), INPUT_SCHEMAS[name], name)


class Inputs:
    """Lazily loaded, validated input tables of one data folder.

    Each table is read once per instance, so a job that uses the same table in
    several branches shares one logical scan (Spark may still reuse exchanges).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def validate_all(self, names: tuple[str, ...] = INPUT_TABLES) -> None:
        """Validate the schemas of ``names`` up front (reads only file footers)."""
        for name in names:
            self[name]


def profile_inputs(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count and column names of each table, one row per table.

    Each count is a separate aggregate (Parquet answers it from footers when no
    filter applies); the column names come from the schema.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def split_required(df: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined): quarantined rows have a NULL in a required column."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return df.filter(complete), df.filter(~complete)


def nan_to_null(column: str) -> F.Column:
    """NaN becomes NULL, every other value (NULL included) passes unchanged."""
    return F.when(F.isnan(column), F.lit(None).cast("double")).otherwise(F.col(column)).alias(column)


def load_commutes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate a commute extract and clean it for the commute feature.

    Returns ``(loaded, quarantined)``: ``loaded`` has NaN times turned into NULL
    and only rows with an ``entity_id``; ``quarantined`` holds the rows without one.
    """
    df = validate_schema(raw, INPUT_SCHEMAS["commutes"], "commutes")
    df = df.select("entity_id", nan_to_null("transit_seconds"), nan_to_null("walking_seconds"))
    return split_required(df, REQUIRED_COLUMNS["commutes"])


def read_commutes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a commute extract from CSV with a header row and the declared schema."""
    return spark.read.csv(path, header=True, schema=INPUT_SCHEMAS["commutes"], mode="FAILFAST")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None,
              sort_by: list[str] | None = None) -> None:
    """Write ``df`` (optionally only ``columns``) as CSV with a header row, replacing earlier output.

    The output is a folder of part files written in parallel; no single task
    gathers the whole table. ``sort_by`` orders the rows across the part files
    (a range-partitioned sort), and only when asked for.
    """
    if columns is not None:
        df = df.select(*columns)
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def run_sql_file(spark: SparkSession, path: str, inputs: Inputs, args: dict | None = None) -> DataFrame:
    """Run the Spark SQL query stored at ``path`` over the validated input tables.

    Every input table is visible to the query under its name (as a temporary
    view of the validated read), and ``args`` fills the query's named
    parameters (``:snapshot`` and the like), so dates and thresholds are not
    edited into the text. The file is read through Spark, so ``path`` may be
    on any file system the cluster reads.
    """
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    for name in INPUT_TABLES:
        inputs[name].createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
