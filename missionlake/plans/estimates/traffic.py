"""Forecast each launchpad's launches for the latest year from the preceding years."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import utc_month
from missionlake.runtime.scratch import materialize_with_metrics
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches

# A month's weight decays by this factor per year, both in the trend and in a launchpad's share of launches.
_YEARLY_DECAY = 0.75
_DAYS_PER_MONTH = 365.25 / 12


def forecast_launchpad_traffic(launches: DataFrame) -> DataFrame:
    """Return forecast and actual launch counts per launchpad for every month of the latest launch year.

    Most launchpads have too few launches to fit their own trend, so one linear trend is fitted to the monthly
    totals and allocated by each launchpad's share. All prior years are used, with recent ones weighted higher.
    """
    monthly_counts, metrics = materialize_with_metrics(
        select_dated_launches(launches, "launchpad")
        .groupBy("launchpad", utc_month("launch_time").alias("month"))
        .agg(F.count("*").alias("launches")),
        first_year=F.min(F.year("month")),
        year=F.max(F.year("month")),
    )
    forecast_year = metrics["year"] or 0
    monthly_counts = monthly_counts.withColumns(
        {
            "month_no": F.expr(
                f"12 * (year(month) - {forecast_year}) + month(month) - 1"
            ),
            "weight": F.expr(
                f"IF(month_no < 0, launches * power({_YEARLY_DECAY}, -month_no / 12), 0)"
            ),
        }
    )
    # Months without launches contribute zero to the least-squares sums, so they need no rows.
    month_offsets = np.arange(
        -12 * max(forecast_year - (metrics["first_year"] or 0), 1), 0
    )
    weights = _YEARLY_DECAY ** (-month_offsets / 12)
    mean_offset = np.average(month_offsets, weights=weights)
    sum_of_squares = weights @ (month_offsets - mean_offset) ** 2
    monthly_rate = f"weight * {_DAYS_PER_MONTH}D / day(last_day(month))"
    trend = monthly_counts.agg(
        F.struct(
            F.expr(f"sum({monthly_rate}) / {weights.sum()}D").alias("level"),
            F.expr(
                f"sum({monthly_rate} * (month_no - {mean_offset}D)) / {sum_of_squares}D"
            ).alias("slope"),
            F.sum("weight").alias("weight"),
        )
    )
    actuals = (
        F.expr(f"sum(IF(month_no = {month_no}, launches, 0))") for month_no in range(12)
    )
    launchpad_months = (
        monthly_counts.groupBy("launchpad")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("month_no").alias("first"),
            F.array(*actuals).alias("actuals"),
        )
        .filter("first < 0")
        .select(
            "launchpad",
            "weight",
            F.posexplode("actuals").alias("month_no", "actual_launches"),
        )
        .withColumns(
            {
                "fleet": trend.scalar(),
                "launch_month": F.expr(f"make_date({forecast_year}, month_no + 1, 1)"),
            }
        )
    )
    return launchpad_months.selectExpr(
        "launchpad",
        "launch_month",
        "actual_launches",
        f"""greatest(fleet.level + fleet.slope * (month_no - {mean_offset}D), 0D)
            * day(last_day(launch_month)) / {_DAYS_PER_MONTH}D
            * coalesce(try_divide(weight, fleet.weight), 0) AS forecast_launches""",
    )


def forecast_launchpad_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launchpad's actual monthly launches in the latest year and the forecast from prior years."""
    return forecast_launchpad_traffic(inputs.raw_launches(spark, data_dir))
