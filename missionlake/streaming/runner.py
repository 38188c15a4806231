"""Helpers for starting streaming queries and replaying an archived table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from missionlake.runtime.files import Location
from missionlake.runtime.scratch import scratch_scope

# Keyword arguments for ``DataStreamWriter.trigger``. By default, a query processes the available data and stops.
Trigger = Mapping[str, object] | None

# Number of batches a table is split into for replay.
REPLAY_BATCHES = 3
_KEY_SAMPLE_SIZE = 1000


def create_stream_writer(
    stream: DataFrame, output_dir: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``output_dir``, so a restarted query resumes from there."""
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The last batch may be reprocessed after a restart."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        create_stream_writer(stream, output_dir, trigger)
        .outputMode(output_mode)
        .foreachBatch(process_in_scratch_scope)
        .start()
    )


def discard(batch_df: DataFrame) -> None:
    """Send an already written batch to the noop sink: Spark only saves aggregation state if the batch is computed."""
    batch_df.write.format("noop").mode("append").save()


def assign_ordered_batches(df: DataFrame, *order_by: str) -> Column:
    """Return a batch id column that splits rows into roughly equal ranges, ordered by integer SQL expressions."""
    sort_key = F.array(*(F.expr(expr).cast("long") for expr in order_by))
    sample = sorted(
        row[0]
        for row in df.select(sort_key.alias("key"))
        .orderBy(F.xxhash64("key"))
        .take(_KEY_SAMPLE_SIZE)
    )
    bounds = (
        sample[len(sample) * batch_id // REPLAY_BATCHES]
        for batch_id in range(1, REPLAY_BATCHES)
        if sample
    )
    return sum(
        (
            (sort_key >= F.lit(bound).cast("array<long>")).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )


def assign_unordered_batches(key: str) -> Column:
    """Return a batch id column that hash-partitions rows by ``key``, ignoring event time."""
    return F.pmod(F.xxhash64(key), F.lit(REPLAY_BATCHES))


def replay(
    df: DataFrame,
    batch_id_col: Column,
    output_dir: str,
    start: Callable[[DataFrame], StreamingQuery],
    read: Callable[[str], DataFrame] | None = None,
    file_format: str = "parquet",
) -> None:
    """Replay rows through a file source one batch at a time, running the query to completion after each.

    Every batch after the first is therefore processed by a query restarted from its checkpoint, and an
    interrupted replay resumes where it stopped. ``start`` receives the streaming DataFrame. For formats
    other than Parquet, ``read`` creates that DataFrame from the source directory.
    """
    spark = df.sparkSession
    staging_dir, source_dir = (
        Location(spark, f"{output_dir}/{name}") for name in ("waiting", "inbox")
    )
    if not staging_dir.exists():
        with Location(spark, output_dir).temporary_child("_pending") as temp_dir:
            df.withColumn("batch", batch_id_col).write.partitionBy("batch").save(
                temp_dir.path, file_format
            )
            temp_dir.move_to(staging_dir)
    source_dir.create()
    if read:
        stream = read(source_dir.path)
    else:
        stream = spark.readStream.schema(df.schema).parquet(
            source_dir.path, recursiveFileLookup=True
        )
    if source_dir.names():
        start(stream).awaitTermination()
    batch_names = [name for name in staging_dir.names() if name.startswith("batch=")]
    for name in sorted(batch_names, key=lambda name: int(name.partition("=")[2])):
        (staging_dir / name).move_to(source_dir / name)
        start(stream).awaitTermination()
