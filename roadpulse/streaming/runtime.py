"""Starting, finishing and inspecting streaming queries."""

from __future__ import annotations

import contextlib
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from roadpulse.sources.tables import FEED_LINES

# Spark's conditions for a checkpoint without a committed batch.
NO_STATE_YET = ("STDS_COMMITTED_BATCH_UNAVAILABLE",)


def read_landed_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as an unbounded stream of ``feed_lines`` rows.

    Every file that appears in the folder is read exactly once, whatever its
    name or the order in which it lands; the offsets in the checkpoint record
    which files were taken.
    """
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_text_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of plain feed text files as a stream of ``(arrival_ts, line)``.

    Lines are split on line feeds only; each is stamped with the time Spark
    reads it, for feeds that land without their own arrival times.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = reader.text(folder)
    return text.select(F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line"))


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table folder (for example a file sink's output) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def state_partitions(spark: SparkSession) -> int:
    """Partitions for the monitor's stateful operators.

    Their state is small whatever the feed volume: one row per open (window,
    weather) or tick, and input rows are combined per partition before the
    shuffle. One partition per core of the cluster is therefore enough, instead
    of the session's shuffle setting, which is sized for batch data.
    """
    return max(1, spark.sparkContext.defaultParallelism)


@contextlib.contextmanager
def starting_with_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` shuffle partitions.

    A streaming query records the shuffle partition count in its checkpoint at
    its first start and keeps it on every restart, so the setting only needs to
    hold while the query starts.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_available(
    writer: DataStreamWriter,
    checkpoint: str,
    path: str | None = None,
    spark: SparkSession | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed.

    With ``spark`` and ``partitions``, a stateful query is started with that
    many state partitions (see ``state_partitions``).
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with starting_with_partitions(spark, partitions) if spark is not None else contextlib.nullcontext():
        query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def read_sink(spark: SparkSession, path: str, schema: StructType, written_at: str | None = None) -> DataFrame:
    """A file sink's committed rows, read with the stream's own schema.

    A job that has not yet processed any file leaves no data file (or no folder
    at all); that reads as an empty table rather than an error. ``written_at`` names a
    column for the time at which a row was written.
    """
    times = [StructField(written_at, TimestampType())] if written_at else []
    try:
        rows = spark.read.schema(schema).parquet(path)
        time = F.col("_metadata.file_modification_time")
        return rows.select(*[time.alias(field.name) for field in times], *schema.names)
    except AnalysisException:
        return spark.createDataFrame([], StructType(times + list(schema)))


def run_state(totals: DataFrame, checkpoint: str) -> None:
    """Bring an aggregate that lives in the checkpoint up to date with everything available.

    The state itself is the result (see ``read_state``), so there is no sink that could
    fall behind it when a run stops between two steps.
    """
    spark = totals.sparkSession
    run_available(totals.writeStream.format("noop").outputMode("update"), checkpoint, None, spark, state_partitions(spark))


def read_state(spark: SparkSession, checkpoint: str, schema: StructType) -> DataFrame:
    """The keys and sums of a checkpointed aggregate, as of its last committed batch.

    ``schema`` names the grouping keys and then the aggregated values, in order. A
    query that has not committed anything yet reads as an empty table.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except (AnalysisException, SparkRuntimeException) as problem:
        if problem.getCondition() not in NO_STATE_YET:
            raise
        return spark.createDataFrame([], schema)
    # By position: the state names its sums after their functions, so names can repeat.
    keys = len(state.schema["key"].dataType)
    parts = {"key": StructType(schema.fields[:keys]), "value": StructType(schema.fields[keys:])}
    return state.select(*[F.col(part).cast(fields).alias(part) for part, fields in parts.items()]).select("key.*", "value.*")


@dataclass
class StreamFolders:
    """Sink and checkpoint folders of one streaming job under a base folder."""

    base: str

    def sink(self, name: str) -> str:
        return os.path.join(self.base, "sinks", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.base, "checkpoints", name)
