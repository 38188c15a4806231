"""Streaming validation of the document feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from missionlake.functions.instants import utc_date
from missionlake.plans.ingest.documents import route_docs
from missionlake.runtime.files import Location
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.streaming.runner import (
    Trigger,
    assign_unordered_batches,
    replay,
    create_stream_writer,
)

_ROUTED_SCHEMA = f"{inputs.LAUNCH_DOCS_SCHEMA}, launch_id string, status string, reason string, route string"


def start_validation(
    docs: DataFrame, output_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Write each document with its validation result to ``route=accepted`` or ``route=quarantine``.

    Both are partitions of one file sink, whose metadata log commits them atomically and exactly once.
    """
    return (
        create_stream_writer(route_docs(docs), output_dir, trigger)
        .partitionBy("route")
        .start(f"{output_dir}/docs", "parquet")
    )


def read_validated_docs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all accepted and quarantined documents that ``start_validation`` has committed under ``output_dir``."""
    docs_dir = Location(spark, f"{output_dir}/docs")
    docs_dir.create()
    return spark.read.schema(_ROUTED_SCHEMA).parquet(docs_dir.path)


def summarize_daily_rejections(validated_docs: DataFrame) -> DataFrame:
    """Return document counts by validation status and the percentage rejected for each UTC day."""
    statuses = ("valid", "invalid", "malformed")
    return (
        validated_docs.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("documents"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_documents")
                for status in statuses
            ),
        )
        .withColumn(
            "rejected_percent",
            F.expr("100D * (documents - valid_documents) / documents"),
        )
    )


def stream_validate_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Accept or quarantine feed documents as they arrive, and return the daily rejection rate."""
    output_dir = out or scratch_path(spark, "validation-stream")
    docs = inputs.launch_docs(spark, data_dir)
    replay(
        docs,
        assign_unordered_batches("doc_id"),
        output_dir,
        lambda stream: start_validation(stream, output_dir),
    )
    return summarize_daily_rejections(read_validated_docs(spark, output_dir))
