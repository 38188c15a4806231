"""Audits of the document feed: validation failures and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions import json_values
from missionlake.operators.validation import parse_violations, validate_documents
from missionlake.plans.ingest.new_fields import unknown_fields_sql
from missionlake.sources import inputs


def validation_failures(docs: DataFrame) -> DataFrame:
    """Count the documents violating each rule per run. A reason lists a rule once, so rows count documents."""
    return (
        validate_documents(docs, "doc")
        .select("run_no", "doc_id", F.inline(parse_violations()))
        .groupBy("run_no", "field_path", "problem")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
    )


def schema_drift(docs: DataFrame) -> DataFrame:
    """Report document fields missing from the schema, by JSON type, with the first and last run they appear in.

    This detects new source fields, even in documents that are not stored.
    """
    path_prefix = r"IF(m.parent_path = '$', '', regexp_replace(m.parent_path, r'\[[0-9]+\]', '[]') || '.')"
    field_info = f"struct({path_prefix} || m.field_name AS field_path, {json_values.json_type('m.value')} AS json_type)"
    return (
        docs.selectExpr("run_no", f"{json_values.parse_variant('doc')} AS document")
        .selectExpr(
            "run_no",
            f"inline(array_distinct(transform({unknown_fields_sql('document')}, m -> {field_info})))",
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.count("*").alias("documents"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
        )
    )


def audit_validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation failures by run, nested field path and problem."""
    return validation_failures(inputs.launch_docs(spark, data_dir))


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source fields that are missing from the schema."""
    return schema_drift(inputs.launch_docs(spark, data_dir))
