"""Detect schema drift: find fields added by the source and query their values from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from missionlake.functions import json_values
from missionlake.plans.ingest.load import load_documents
from missionlake.plans.ingest.rehearsals import create_seeded_store
from missionlake.schema import LAUNCH_SCHEMA
from missionlake.sources import inputs


def unknown_fields_sql(document: str) -> str:
    """Build SQL for the ``parent_path``, ``field_name`` and ``value`` of each variant field not in the schema.

    Only objects declared in the schema are searched. The root launch object has the path ``$``.
    """
    return _unknown_fields_sql(document, LAUNCH_SCHEMA, None, 0)


def detect_new_fields(launches: DataFrame) -> DataFrame:
    """Return one row per undeclared field in each stored launch, with its path, JSON type and value."""
    parsed = launches.selectExpr(
        "id",
        "explode(array(try_parse_json(coalesce(source_data, launch_data)))) AS document",
    )
    return parsed.selectExpr(
        "id", f"inline({unknown_fields_sql('document')})"
    ).selectExpr(
        "id",
        "parent_path",
        "field_name",
        f"{json_values.json_type('value')} AS json_type",
        f"{json_values.as_string('value')} AS text_value",
        "IF(json_type = 'number', try_cast(value AS DOUBLE), NULL) AS number_value",
        "to_json(value) AS value_json",
    )


def _unknown_fields_sql(
    value: str, dtype: DataType, path: str | None, depth: int
) -> str | None:
    """Build the unknown-field SQL recursively, or return None if ``dtype`` has no struct at any level.

    ``path`` is a SQL expression, or None for the root launch object.
    """
    if isinstance(dtype, ArrayType):
        nested = _unknown_fields_sql(
            "element", dtype.elementType, f"{path} || '[' || place || ']'", depth
        )
        return nested and _flat_map_sql(
            f"try_cast({value} AS ARRAY<VARIANT>)", "(element, place)", nested
        )
    if not isinstance(dtype, StructType):
        return None
    map_var = f"members{depth}"
    prefix = f"{path} || '.' || " if path else ""
    unknown_sql = f"""
        transform(
            filter(map_entries({map_var}), m -> m.key NOT IN {tuple(dtype.names)}),
            m -> struct({path or "'$'"} AS parent_path, m.key AS field_name, m.value AS value))"""
    nested = (
        _unknown_fields_sql(
            f"{map_var}['{f.name}']", f.dataType, f"{prefix}'{f.name}'", depth + 1
        )
        for f in dtype
    )
    combined_sql = f"concat({', '.join([unknown_sql, *filter(None, nested)])})"
    return _flat_map_sql(
        f"array_compact(array(try_cast({value} AS MAP<STRING, VARIANT>)))",
        map_var,
        combined_sql,
    )


def _flat_map_sql(array_sql: str, lambda_params: str, lambda_body: str) -> str:
    return f"coalesce(flatten(transform({array_sql}, {lambda_params} -> {lambda_body})), array())"


def query_new_source_fields(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the feed into a copy of the store and return the values of all stored fields not in the schema."""
    store = create_seeded_store(spark, data_dir, out)
    load_documents(store, inputs.launch_docs(spark, data_dir), keep_late=True)
    return detect_new_fields(store.launches.read())
