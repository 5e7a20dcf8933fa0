"""Which entities have come back, from a stream of the new period's daily loads.

The table of returns is on disk from the start, with a row for each cohort entity, and every
batch updates the rows of those that it names. A row keeps the first days on which
the entity was present, as many as it takes to count as back, so that late rows can be merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import config as C
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.streaming.attendance import daily_source
from rollcall.streaming.state import BucketedTable

RETURNS = "entity_id long, present_days long, returned boolean, returned_on date, last_present date, first_days array<date>"


class ReturnTable(BucketedTable):
    """Since when each entity of a cohort is back: once it has ``least`` present rows."""

    def __init__(self, spark: SparkSession, root: str, least: int = 5):
        super().__init__(spark, root, RETURNS)
        self.least = least

    def start(self, cohort: DataFrame) -> None:
        """Write version 0, in which nobody is back yet, unless it is there."""
        if not self.versions():
            self._merge(cohort.select("entity_id").distinct().withColumns({"n": F.lit(0).cast("long"), "days": F.array().cast("array<date>"), "last": F.lit(None).cast("date")}), 0)

    def add(self, present: DataFrame, batch_id: int) -> None:
        """Count the ``present`` rows (``entity_id, day``) of a batch for the entities of the cohort."""
        days = present.groupBy("entity_id", "day").agg(F.count(F.lit(1)).alias("n"))
        # a day counts once for each of its rows, but more than ``least`` make no difference
        repeated = F.array_repeat("day", F.least("n", F.lit(self.least)).cast("int"))
        own = days.groupBy("entity_id").agg(F.sum("n").alias("n"), F.flatten(F.collect_list(repeated)).alias("days"), F.max("day").alias("last"))
        cohort = self.read(before=1).select("entity_id")
        self._merge(own.join(cohort, "entity_id", "left_semi"), batch_id + 1)

    def _merge(self, changes: DataFrame, version: int) -> None:
        count = F.coalesce("old.present_days", F.lit(0)) + F.coalesce("new.n", F.lit(0))
        none = F.array().cast("array<date>")
        first = F.slice(F.sort_array(F.concat(F.coalesce("old.first_days", none), F.coalesce("new.days", none))), 1, self.least)
        back = F.when(count >= self.least, F.element_at(first, self.least))
        columns = {"present_days": count, "returned": count >= self.least, "returned_on": back, "last_present": F.greatest("old.last_present", "new.last"), "first_days": first}
        self.update(changes, [value.alias(name) for name, value in columns.items()], version)

    def result(self) -> DataFrame:
        return self.read().drop("first_days")


def track_returns(spark: SparkSession, root: str, state_dir: str, cohort: DataFrame, outcome: C.Window = C.SECOND_OUTCOME,
                  table: str = "daily_status_next", files_per_batch: int | None = None) -> DataFrame:
    """Read what has arrived in ``table`` since the last call with this ``state_dir``; returns the table of returns.

    The cohort is that of the first call.
    """
    source, glob = daily_source(spark, root, table)
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    wanted = F.col("day").between(F.lit(outcome.start), F.lit(outcome.end)) & (F.col("status") == C.PRESENT)
    returns = ReturnTable(spark, f"{state_dir}/returns")
    returns.start(cohort)
    stream = reader.parquet(source).filter(wanted).select("entity_id", "day")
    query = stream.writeStream.foreachBatch(returns.add).option("checkpointLocation", f"{state_dir}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return returns.result()
