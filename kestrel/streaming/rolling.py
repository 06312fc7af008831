"""Streams that remember an hour: redelivery removal and minute counts that never change once written.

Records arrive in the order of their receiving time. Each micro-batch reads the state
that its predecessor left, adds its own records, writes what has become final and leaves
a new state. Both are folders named after the batch, and the state is written last: a
batch repeated after a stop reads the same state and replaces its own output. States
hold digests and counts instead of payloads, and nothing that is over an hour old.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.contracts import ONBOARDING_CONTRACT
from kestrel.session import materialize, scratch_path
from kestrel.sources.tables import path_status
from kestrel.streaming.events import event_stream, validated
from kestrel.streaming.sinks import record_digest

# How long after a record's first copy others may arrive, and after a minute's end its records.
HOUR = "interval 1 hour"
Step = Callable[[DataFrame | None, DataFrame], tuple[DataFrame, DataFrame]]


def event_digest() -> Column:
    """What copies of an onboarding event share."""
    return record_digest(F.lit("onboarding"), F.col("msg_key"), F.col("payload"), F.col("produced_at"))


def newest(batch: DataFrame) -> DataFrame:
    """One row with the greatest receiving time of a batch."""
    return F.broadcast(batch.agg(F.max("received_at").alias("newest")))


class RollingStream:
    """Final rows and open state of a stream below one folder.

    ``step`` turns the state before a batch (None at first) and the batch into the
    state after it and the rows that have become final.
    """

    def __init__(self, spark: SparkSession, folder: str, step: Step):
        self.spark, self.folder, self.step = spark, folder.rstrip("/"), step

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        before = f"{self.folder}/open/batch_id={batch_id - 1}"
        state = self.spark.read.parquet(before) if path_status(self.spark, before) else None
        after, final = self.step(state, batch)
        final.write.mode("overwrite").parquet(f"{self.folder}/final/batch_id={batch_id}")
        after.write.mode("overwrite").parquet(f"{self.folder}/open/batch_id={batch_id}")

    def drain(self, stream: DataFrame) -> RollingStream:
        """Work off what the stream holds; a later run goes on from there."""
        (stream.writeStream.foreachBatch(self._append).option("checkpointLocation", f"{self.folder}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        if path_status(self.spark, f"{self.folder}/open") is None:
            self._append(self.spark.createDataFrame([], stream.schema), -1)
        return self

    def _latest(self) -> int:
        """The last batch whose state was written whole."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/open/batch_id=*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return max(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def final(self) -> DataFrame:
        """The final rows of all batches that have left a state."""
        return self.spark.read.parquet(f"{self.folder}/final").where(F.col("batch_id") <= self._latest()).drop("batch_id")

    def open(self) -> DataFrame:
        """The state that the latest batch has left."""
        return self.spark.read.parquet(f"{self.folder}/open/batch_id={self._latest()}")


def count_copies(state: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First copy and number of copies of each record; final an hour after the first was received."""
    kept = ["offset_id", "received_at", "msg_key", "produced_at"]
    rows = batch.select(event_digest().alias("record"), *kept, F.lit(1).cast("long").alias("copies"))
    both = rows if state is None else state.unionByName(rows)
    merged = both.groupBy("record").agg(F.min_by(F.struct(*kept), "offset_id").alias("first"), F.sum("copies").alias("copies"))
    merged = materialize(merged.select("record", "first.*", "copies").crossJoin(newest(batch)))
    over = F.col("received_at") + F.expr(HOUR) < F.col("newest")
    return merged.where(~over).drop("newest"), merged.where(over).drop("newest", "record")


def count_minutes(state: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid, invalid and late records per minute; final once a record has arrived an hour after its end.

    A record that comes later than that counts as late in the minute that received
    it. The state holds the digests of open minutes' records, so copies count once.
    """
    minute, end = F.date_trunc("minute", "produced_at"), F.expr(f"interval 1 minute + {HOUR}")
    late = F.col("received_at") >= minute + end
    rows = validated(batch, ONBOARDING_CONTRACT).select(
        F.when(late, F.date_trunc("minute", "received_at")).otherwise(minute).alias("minute"),
        F.when(~late, event_digest()).alias("record"), F.when(~late, F.col("is_valid")).alias("is_valid"),
        late.cast("long").alias("late_dropped"))
    both = rows if state is None else state.unionByName(rows)
    merged = both.groupBy("minute", "record").agg(F.first("is_valid").alias("is_valid"), F.sum("late_dropped").alias("late_dropped"))
    merged = materialize(merged.crossJoin(newest(batch)))
    over = F.col("newest") >= F.col("minute") + end
    counts = merged.where(over).groupBy(F.col("minute").alias("window_start")).agg(
        F.count_if("is_valid").alias("processed"), F.count_if(~F.col("is_valid")).alias("errors"), F.sum("late_dropped").alias("late_dropped"))
    return merged.where(~over).drop("newest"), counts.select(
        "window_start", (F.col("window_start") + F.expr("interval 1 minute")).alias("window_end"), "processed", "errors", "late_dropped")


def stream_redelivery_dedupe(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Onboarding stream with broker redeliveries removed: first copy and copy count per record."""
    stream = RollingStream(spark, sink or scratch_path(spark, "copies"), count_copies).drain(event_stream(spark, folder, "onboarding_events"))
    return stream.final().unionByName(stream.open().drop("record"))


def live_minute_counters(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Processed, failed and late onboarding records of every minute that can no longer change."""
    stream = RollingStream(spark, sink or scratch_path(spark, "minutes"), count_minutes)
    return stream.drain(event_stream(spark, folder, "onboarding_events")).final()
