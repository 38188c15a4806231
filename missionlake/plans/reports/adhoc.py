"""Run ad hoc Spark SQL files against ``raw_launches`` and ``launch_aggregates``.

The files in ``examples`` show the four headline reports and a join of both tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from missionlake.functions.instants import instant_sql
from missionlake.functions.json_values import json_type, let
from missionlake.functions.launches import launch_mass_sql
from missionlake.operators.totals import (
    MEASURE_COLUMNS,
    aggregate_launch_totals,
    summary_columns,
)
from missionlake.runtime.scratch import materialized
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

EXAMPLES_DIR = Path(__file__).with_name("examples")

_VALUE_AT_PATH_SQL = "try_variant_get(parse_json(document), path)"
# SQL functions available to ad hoc queries. Catalyst inlines them like any built-in expression.
_SQL_FUNCTIONS = {
    "instant(text STRING) RETURNS TIMESTAMP_LTZ": instant_sql("text"),
    "launch_mass(document STRING) RETURNS DOUBLE": launch_mass_sql(
        "from_json(document, 'payloads array<struct<mass_kg: double>>').payloads"
    ),
    "json_extract(document STRING, path STRING) RETURNS STRING": f"to_json({_VALUE_AT_PATH_SQL})",
    "json_extract_scalar(document STRING, path STRING) RETURNS STRING": let(
        "found",
        _VALUE_AT_PATH_SQL,
        f"IF({json_type('found')} IN ('array', 'object'), NULL, string(found))",
    ),
}


def register_launches(launches: DataFrame) -> None:
    """Register temp views for launches that are not in a ``Store``, materializing their summary eagerly."""
    launches.createOrReplaceTempView("raw_launches")
    summary = aggregate_launch_totals(
        select_launch_columns(launches, *MEASURE_COLUMNS)
    ).select(*summary_columns())
    materialized(summary).createOrReplaceTempView("launch_aggregates")


def run_sql_file(
    spark: SparkSession,
    path: str | Path,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the SQL statement in a local file, binding ``:name`` markers to ``parameters``.

    The ``parsed_launches`` view is ``raw_launches`` plus the document as a variant column, ``launch``. It is parsed
    once for any number of paths, such as ``launch:links.webcast::string``. Queries can also use these functions,
    which parse their input on every call:

    * ``instant(text)``: a date string as a timestamp, or null if it cannot be parsed;
    * ``launch_mass(document)``: the sum of the known payload masses;
    * ``json_extract(document, path)``: the JSON string at a path such as ``$.links.patch``;
    * ``json_extract_scalar(document, path)``: a scalar as a string, or null for an array or object.

    Unnest arrays with ``LATERAL VIEW [OUTER] explode(launch:payloads::array<string>)``.
    """
    # Use a generator because, unlike a projection, it is not inlined into filters by predicate pushdown.
    parsed = spark.table("raw_launches").selectExpr(
        "*", "explode(array(parse_json(launch_data))) AS launch"
    )
    parsed.createOrReplaceTempView("parsed_launches")
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return spark.sql(
        Path(path).read_text(encoding="utf-8"), args=dict(parameters or {})
    )


def adhoc_sql_over_store(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | Path = EXAMPLES_DIR / "orbits_against_summary.sql",
) -> DataFrame:
    """Run a SQL file over the stored launches. The default query compares each orbit with the summary."""
    register_launches(inputs.raw_launches(spark, data_dir))
    return run_sql_file(spark, sql_file)
