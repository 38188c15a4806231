"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from missionlake.llm import arrays
from missionlake.runtime.files import estimate_size_bytes
from missionlake.runtime.session import ship_package

# Word-level processing uses roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20
# Spark's minimum file split size, and the input size below which a shuffle is not worth its cost.
_MIN_SPLIT_BYTES = 4 << 20
_SINGLE_TASK_BYTES = 2 << 20

Columns = dict[str, Any]


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``func``, which maps a binary array of texts to a dict of columns.

    Existing columns with the same names are replaced. Only ``text`` and ``extra_cols`` are serialized to Python.
    """
    ship_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch.field(0), slice_bytes):
                yield _to_record_batch(
                    func(*batch[row_slice].flatten()), pa.schema(arrow_type)
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    udf = F.arrow_udf(apply, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "_result")
    result_df = docs.withColumn(
        result_col, udf(F.struct(F.col("text").cast("binary"), *extra_cols))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must yield dicts of columns matching ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(apply, spark_schema)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[slice]], Columns],
    schema: str,
) -> DataFrame:
    """Batched ``map_groups`` for many small groups: ``func`` receives a batch and one slice per complete group."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in batches:
            rows_per_slice = max(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), 1)
            for start in range(0, len(batch), rows_per_slice):
                combined = pa.concat_batches(
                    [*carryover, batch.slice(start, rows_per_slice)]
                )
                *groups, last_group = starmap(
                    slice, pairwise(arrays.run_offsets(combined[key].to_numpy()))
                )
                carryover = [combined[last_group]]
                if groups:
                    yield func(combined[: last_group.start], groups)
        for group in carryover:
            yield func(group, [slice(0, len(group))])

    return map_partitions(df.repartition(key).sortWithinPartitions(key), apply, schema)


def bounded_sample(df: DataFrame, row_count: int, max_rows: int, key: str) -> DataFrame:
    """Sample up to ``max_rows`` of ``row_count`` rows by lowest key hash, independent of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 52)) / (1 << 52)
    return (
        df.where(hash_fraction * row_count <= 2 * max_rows + 100)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the tasks needed to cap input file bytes per task, using all cores if the input is large enough."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        -(-size_bytes // bytes_per_task),
        min(cores, size_bytes // _SINGLE_TASK_BYTES),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for one split per core but still worth a shuffle."""
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        size_bytes is not None
        and _SINGLE_TASK_BYTES < size_bytes <= cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )
