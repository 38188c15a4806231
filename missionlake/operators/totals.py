"""Launch summary metrics, computed from mergeable partial aggregates.

Averages cannot be merged, but sums and counts can. These totals allow a summary to be updated incrementally
from new launches, and groups to be rolled up into subtotals without rescanning the launches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURE_COLUMNS = ("launch_time", "success", "total_mass_kg", "launch_delay_seconds")

_SUM_EXPRESSIONS = {
    "total_launches": "count(*)",
    "successful_launches": "sum(IF(success, 1, 0))",
    "mass_sum": "sum(total_mass_kg)",
    "mass_count": "count(total_mass_kg)",
    "delay_sum": "sum(double(launch_delay_seconds))",
    "delay_count": "count(launch_delay_seconds)",
}
TOTAL_COLUMNS = (*_SUM_EXPRESSIONS, "newest_launch_time")


def aggregate_launch_totals(measures: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``MEASURE_COLUMNS`` into ``TOTAL_COLUMNS`` per key; without keys, always return one row."""
    sums = (F.expr(expr).alias(name) for name, expr in _SUM_EXPRESSIONS.items())
    return measures.groupBy(*keys).agg(
        *sums, F.max("launch_time").alias("newest_launch_time")
    )


def combine_totals(window: Window | None = None) -> list[Column]:
    """Return the aggregate expressions that merge partial totals, in a ``groupBy`` or over a window."""
    aggs = {
        **{name: F.sum(name) for name in _SUM_EXPRESSIONS},
        "newest_launch_time": F.max("newest_launch_time"),
    }
    return [
        (agg.over(window) if window else agg).alias(name) for name, agg in aggs.items()
    ]


def summary_metrics() -> list[Column]:
    """Return the four summary metrics derived from a row of totals.

    The average mass excludes launches without a known mass, and the average delay includes negative
    delays. The success count is null when there are no launches.
    """
    return [
        F.col("total_launches"),
        F.col("successful_launches"),
        F.try_divide("mass_sum", "mass_count").alias("average_payload_mass_kg"),
        F.try_divide("delay_sum", "delay_count").alias("average_launch_delay_seconds"),
    ]


def summary_columns() -> list[Column]:
    """Return the columns of the single-row summary table, including the current timestamp."""
    return [
        F.lit(1).alias("id"),
        *summary_metrics(),
        F.current_timestamp().alias("last_updated_utc"),
    ]
