"""Tables of distinct events, filled from a feed that delivers some events again.

Copies of an event are alike in all columns, so a copy belongs to the same UTC day of event
time as the first one, however late it arrives.  A table has a folder for each month, with
rows sorted by day.  A micro-batch reads the ids of its own days, and adds the events that
are not there.  No streaming state is kept, and a batch that is replayed after a failure adds only what it had
not written yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.functions import utc_date
from shelfwise.streaming.changelog import read_or_empty

MONTH = "_event_month"
DAY = "_event_day"
NO_DAY = "none"


@dataclass(frozen=True)
class EventLog:
    """Rows ``schema`` at ``path``, one per ``event_id``.  ``by`` names a column that comes first
    in the folder layout and, like all others, is the same in all copies."""

    path: str
    schema: T.StructType
    by: str | None = None

    def fill(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(lambda batch, _: self.add(batch))

    def add(self, batch: DataFrame) -> None:
        """Add the events of ``batch`` that the table does not hold yet."""
        day = F.coalesce(utc_date("event_time").cast("string"), F.lit(NO_DAY))
        arrived = batch.select(*self.schema.names, day.alias(DAY)).withColumn(MONTH, F.substring(DAY, 1, 7)).persist()
        days = [r[0] for r in arrived.select(DAY).distinct().collect()]  # calendar days
        same_days = F.col(MONTH).isin({day[:7] for day in days}) & F.col(DAY).isin(days)
        held = self._stored(batch.sparkSession).where(same_days).select("event_id")
        fresh = arrived.join(held, "event_id", "left_anti").dropDuplicates(["event_id"])
        # Dealt by ranges, so a month has few files and a busy one is written by several tasks.
        order = [*self._layout(), DAY, "event_id"]
        self._append(fresh.repartitionByRange(*order).sortWithinPartitions(*order))
        arrived.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).select(*self.schema.names)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The table's events as a stream, each of them once."""
        self._append(spark.createDataFrame([], self._fields()))  # the folder must exist
        return spark.readStream.schema(self._fields()).parquet(self.path).select(*self.schema.names)

    def _layout(self) -> list[str]:
        return [MONTH] if self.by is None else [self.by, MONTH]

    def _append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy(*self._layout()).parquet(self.path)

    def _fields(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *[T.StructField(name, T.StringType()) for name in (DAY, MONTH)]])

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.path, self._fields())
