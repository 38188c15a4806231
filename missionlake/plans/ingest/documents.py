"""Validate, normalize and repair documents from the launch document feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions import json_values
from missionlake.functions.launches import launch_delay, launch_mass
from missionlake.operators.references import as_document_payloads, resolve_payloads
from missionlake.operators.validation import (
    parse_violations,
    validate_documents,
    to_stored_json,
)
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.tables import PublishedTable

# Prefilter before parsing: match the key followed by a string array, or a Unicode escape that could encode the key.
_BARE_PAYLOAD_IDS_PATTERN = r'"payloads"\s*:\s*\[\s*"|\\u00[67]'


def route_docs(docs: DataFrame) -> DataFrame:
    """Add the validation result, launch id and ``route`` (accepted or quarantine) to each feed row."""
    return validate_documents(docs, "doc").selectExpr(
        *docs.columns,
        "launch_id",
        "status",
        "reason",
        "IF(status = 'valid', 'accepted', 'quarantine') AS route",
    )


def normalize_docs(docs: DataFrame) -> DataFrame:
    """Return valid documents in their storage format, with commonly queried values as columns."""
    return (
        validate_documents(docs, "doc")
        .filter("status = 'valid'")
        .select(
            "doc_id",
            *(
                f"launch.{name}"
                for name in ("id", "flight_number", "upcoming", "success")
            ),
            F.col("launch.window").alias("window_seconds"),
            launch_delay("launch.static_fire_date_utc", "launch.date_utc").alias(
                "launch_delay_seconds"
            ),
            launch_mass("launch.payloads").alias("total_mass_kg"),
            to_stored_json().alias("launch_data"),
        )
    )


def repair_docs(docs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Select documents with bare payload ids, resolve the ids against ``payloads`` and revalidate.

    ``outcome`` is unresolved, invalid or repaired. Repaired rows contain the updated ``doc`` and can be
    loaded like any other feed row; the rest keep their original text and get a ``reason``.
    """
    payload_ids_sql = f"""transform(try_variant_get({json_values.parse_variant('doc')}, '$.payloads', 'array<variant>'),
                        entry -> {json_values.as_string('entry')})"""
    unpopulated_df = (
        docs.filter(F.col("doc").rlike(_BARE_PAYLOAD_IDS_PATTERN))
        .selectExpr("*", f"explode(array({payload_ids_sql})) AS payload_ids")
        .filter(
            "array_size(payload_ids) > 0 AND forall(payload_ids, id -> id IS NOT NULL)"
        )
    )
    populated_df = resolve_payloads(unpopulated_df, "doc_id", payloads).selectExpr(
        *docs.columns,
        "array_size(payload_ids) AS payload_count",
        "unresolved",
        f"""to_json(map_concat(
                map_filter(CAST(parse_json(doc) AS MAP<STRING, VARIANT>), (key, _) -> key != 'payloads'),
                map('payloads', to_variant_object({as_document_payloads()})))) AS document""",
    )
    is_repaired = F.expr("unresolved = 0 AND status = 'valid'")
    return validate_documents(populated_df).select(
        *(name for name in docs.columns if name != "doc"),
        F.when(is_repaired, F.col("document")).otherwise(F.col("doc")).alias("doc"),
        F.when(is_repaired, "repaired")
        .otherwise(F.expr("IF(unresolved > 0, 'unresolved', 'invalid')"))
        .alias("outcome"),
        F.expr("IF(unresolved > 0, 'payloads[]:unknown_id', reason)").alias("reason"),
        "payload_count",
        F.when(is_repaired, F.col("launch_id")).alias("launch_id"),
        F.when(is_repaired, launch_mass("launch.payloads")).alias("total_mass_kg"),
        F.when(is_repaired, "accepted").otherwise("quarantine").alias("route"),
    )


def validate_launch_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid documents, quarantine the rest and return each document's validation result."""
    routed_df = _write_by_route(route_docs(inputs.launch_docs(spark, data_dir)), out)
    root_fields = F.transform(
        parse_violations(),
        lambda violation: F.regexp_extract(violation.field_path, r"^\w+", 0),
    )
    bad_fields = F.array_join(F.array_sort(F.array_distinct(root_fields)), ",")
    return routed_df.select(
        "doc_id",
        "status",
        F.when(F.col("status") == "invalid", bad_fields).alias("bad_fields"),
        "launch_id",
    )


def normalize_launch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid documents with normalized types, all schema fields, defaults and the launch delay."""
    return normalize_docs(inputs.launch_docs(spark, data_dir))


def repair_unpopulated_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the documents that can be repaired from their payload records and quarantine the rest."""
    repair_results = repair_docs(
        inputs.launch_docs(spark, data_dir), inputs.payload_records(spark, data_dir)
    )
    return _write_by_route(repair_results, out).select(
        "doc_id", "outcome", "payload_count", "launch_id", "total_mass_kg"
    )


def _write_by_route(df: DataFrame, out: str | None) -> DataFrame:
    """Write the accepted and quarantine ``route`` partitions in one pass and one commit, then read both back."""
    table = PublishedTable(
        df.sparkSession, out or scratch_path(df.sparkSession, "docs"), df.schema
    )
    table.replace(df, partition_by=["route"])
    return table.read()
