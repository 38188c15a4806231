"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of a loop, and lets each later reader take
only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from missionlake.runtime.files import Location
from missionlake.runtime.session import get_application_folder

_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return (_get_scratch_folder(spark) / f"{purpose}-{uuid4().hex}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs."""
    with _get_scratch_folder(spark).temporary_child("scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialized(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``rows`` to scratch as Parquet and return a DataFrame that reads them back."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, partition_by: Sequence[str] = (), **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with metrics observed during the write, avoiding a second pass."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        materialized(rows.observe(observation, *metric_columns), partition_by),
        observation.get,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return them with the row count."""
    rows, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return rows, metrics["rows"]


def _get_scratch_folder(spark: SparkSession) -> Location:
    return _scratch_scope.get() or get_application_folder(spark)
