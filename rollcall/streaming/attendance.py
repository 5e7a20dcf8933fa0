"""Running attendance counts per entity from a stream of daily status loads.

Loads arrive as new files of daily status rows. A later load of the same
(entity, day) replaces the earlier row (the one with the largest
``loaded_at`` wins; ties go to the smallest status, excused flag and
warehouse id, the rule of ``daily_status_latest``), and no row is dropped
for arriving late.

Every micro-batch is handled with DataFrame operations in ``foreachBatch``:

1. the batch's rows of the window are reduced to the best row per
   (entity, day), a ``min`` over an ordering struct combined map-side;
2. the current best rows of the days the batch touches are read from
   :class:`LatestRows`, an append-only Parquet log under the shared folder laid
   out as ``batch=<id>/day=<date>``, taking only batches before this one;
3. where the batch's row beats the current one, the new row is appended to
   the log under this batch's id, and the change of its contribution to the
   counts is summed per entity and added to :class:`RunningProfile`, which
   rewrites only the buckets of entities that changed.

The work of a batch grows with the batch and the days and buckets it touches, not with the
history. Because a batch reads only earlier batches and overwrites its own
folders, a replayed batch rebuilds the same log entries and the same table
version, and a restart resumes from the stream checkpoint: rows are neither
lost nor counted twice. The per-key reduction runs in the JVM; a hot entity's
rows are spread over its days and pre-combined in every partition.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.functions.expressions import rate_half_up
from rollcall.operators.quality import daily_status_latest, latest_first_key
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.sources.storage import existing
from rollcall.sources.tables import table_path
from rollcall.streaming.state import BucketedTable

COUNT_COLUMNS = ("present_days", "tardy_days", "absent_days", "excused_days")
LOG_SCHEMA = (
    "entity_id long, best struct<k0: long, k1: boolean, status: string, k2: boolean, excused: string, "
    "k3: boolean, warehouse_id: long, loaded_at: timestamp_ntz>, batch long, day date"
)


def _contribution(best: str) -> list[F.Column]:
    """Present, tardy, unexcused and excused absence indicators (0/1) of a best-row struct; 0s for NULL."""
    status, excused = F.col(f"{best}.status"), F.col(f"{best}.excused")
    flags = [
        status == C.PRESENT,
        status == C.TARDY,
        (status == C.ABSENT) & (excused == C.UNEXCUSED_TEXT),
        (status == C.ABSENT) & (excused == C.EXCUSED_TEXT),
    ]
    return [F.coalesce(f.cast("long"), F.lit(0)) for f in flags]


class LatestRows:
    """Best row per (entity, day) as an append-only log: ``<root>/batch=<id>/day=<date>``.

    A batch appends only the rows it improved, so the current row of a key is
    the smallest ordering struct logged for it (the last one appended).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self, batch_id: int, days: list[date]) -> DataFrame | None:
        """Current best rows of ``days`` as of the end of the batch before ``batch_id``."""
        if not existing(self.spark, f"{self.root}/batch=*/_SUCCESS"):  # no batch has written yet
            return None
        log = self.spark.read.schema(LOG_SCHEMA).option("basePath", self.root).parquet(self.root)
        log = log.filter((F.col("batch") < batch_id) & F.col("day").isin(days))
        return log.groupBy("day", "entity_id").agg(F.min("best").alias("old"))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``(entity_id, day, best)`` as this batch's entries, replacing any from an earlier attempt."""
        rows.select("entity_id", "best", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{self.root}/batch={batch_id}"
        )


def window_rows(stream: DataFrame, start: date, end: date) -> DataFrame:
    """Rows of ``[start, end]``."""
    return stream.filter(F.col("day").between(F.lit(start), F.lit(end)))


def apply_loads(batch: DataFrame, batch_id: int, latest: LatestRows, count: Callable[[DataFrame, int], None]) -> None:
    """Fold one micro-batch of window rows into the log of best rows, and ``count`` what changed.

    ``count`` gets ``entity_id, day, new, old``, a row for each day of an entity whose best row is another one now.
    """
    # Kept as plain columns; the ordering struct is wider and is built where rows are compared or written.
    best = daily_status_latest(batch).persist(StorageLevel.MEMORY_AND_DISK)
    changed = None
    try:
        # The window bounds the number of distinct days, so this list stays small.
        days = [r[0] for r in best.select("day").distinct().collect()]
        current = latest.current(batch_id, days) if days else None
        new = best.select("day", "entity_id", latest_first_key().alias("new"))
        if current is None:
            changed = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        else:
            joined = new.join(current, ["day", "entity_id"], "left")
            changed = joined.filter(F.col("old").isNull() | (F.col("new") < F.col("old"))).persist(StorageLevel.MEMORY_AND_DISK)
        latest.append(changed.select("entity_id", "day", F.col("new").alias("best")), batch_id)
        count(changed, batch_id)
    finally:
        if changed is not None:
            changed.unpersist()
        best.unpersist()


def _profile(counts: DataFrame) -> DataFrame:
    p, t, a, e = (F.col(c) for c in COUNT_COLUMNS)
    return counts.select("entity_id", *COUNT_COLUMNS, rate_half_up(a, p + t + a + e).alias("absent_rate"))


class RunningProfile(BucketedTable):
    """Running counts of each entity. Batch ``n`` writes version ``n`` of the buckets that it changes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "entity_id long, rows long, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS))

    def count(self, changed: DataFrame, batch_id: int) -> None:
        """Add what each changed day counts for now, less what it counted for before."""
        changes = zip(_contribution("new"), _contribution("old"), ("d_present", "d_tardy", "d_absent", "d_excused"))
        self.apply(changed.select("entity_id", F.col("old").isNull().cast("long").alias("d_rows"), *((new - old).alias(c) for new, old, c in changes)), batch_id)

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to the counts as they were before this batch."""
        columns = dict(zip(("rows", *COUNT_COLUMNS), ("d_rows", "d_present", "d_tardy", "d_absent", "d_excused")))
        summed = deltas.groupBy("entity_id").agg(*(F.sum(c).alias(c) for c in columns.values()))
        added = [(F.coalesce(F.col(f"old.{a}"), F.lit(0)) + F.coalesce(F.col(f"new.{d}"), F.lit(0))).alias(a) for a, d in columns.items()]
        self.update(summed, added, batch_id)

    def result(self) -> DataFrame:
        return _profile(self.read().filter(F.col("rows") > 0))


def follow_loads(spark: SparkSession, source_dir: str, state_dir: str, start: date, end: date, count: Callable[[DataFrame, int], None],
                 glob: str = "*.parquet", once: bool = True, files_per_batch: int | None = None):
    """Start (or resume) a stream over Parquet files arriving in ``source_dir``, with ``count`` called in each batch.

    ``state_dir`` holds the stream checkpoint and the log of best rows; it must be on
    storage shared by the cluster. With ``once`` the query processes what is
    available and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["daily_status"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    latest = LatestRows(spark, f"{state_dir}/latest")
    query = (
        window_rows(reader.parquet(source_dir), start, end)
        .writeStream.foreachBatch(lambda df, batch_id: apply_loads(df, batch_id, latest, count))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime="1 minute")
    handle = query.start()
    if once:
        handle.awaitTermination()
    return handle


def run_attendance_stream(spark: SparkSession, source_dir: str, state_dir: str, start: date, end: date, **options):
    """Keep the running profile in ``state_dir`` up to date with the loads in ``source_dir``; see ``follow_loads``."""
    table = RunningProfile(spark, f"{state_dir}/profile")
    return table, follow_loads(spark, source_dir, state_dir, start, end, table.count, **options)


def daily_source(spark: SparkSession, root: str, table: str = "daily_status") -> tuple[str, str]:
    """The folder and file pattern under which the files of a daily table arrive, a file or a folder itself."""
    path = table_path(root, table)
    return (path, "*.parquet") if any(is_folder for _, is_folder in existing(spark, path)) else (root, f"{table}.parquet")


def attendance_stream_profile(spark: SparkSession, root: str, state_dir: str,
                              period: C.Period = C.SCORE_PERIOD) -> DataFrame:
    """Run the stream over ``root``'s daily status table and return the running table."""
    source, glob = daily_source(spark, root)
    table, _ = run_attendance_stream(spark, source, state_dir, period.attendance.start, period.attendance.end, glob=glob)
    return table.result()
