"""Impute the payload masses that the reports skip or count as zero."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_metrics, scratch_path
from missionlake.sources import inputs
from missionlake.sources.tables import PublishedTable

logger = logging.getLogger(__name__)

# Fixed-point scale factor: logarithms are stored as integers so that their sums are exact.
_STEPS = 10_000
# Prior weight, in payloads, used to shrink a group's mean toward that of its parent group.
_PRIOR_PAYLOADS = 2


def estimated_masses(payloads: DataFrame) -> DataFrame:
    """Return each payload with a leave-one-out ``estimated_mass_kg`` based on all other known masses.

    The estimate is the geometric mean of the payloads with the same type and orbit. Small groups shrink toward
    the type mean, which shrinks toward the global mean. The payload's own term is subtracted from each sum;
    the sums are integers, so nothing leaks and the known masses can be used to evaluate the estimates.
    """
    group_keys = ["type", "plain_orbit"]
    features = payloads.selectExpr(
        "payload_id",
        "mass_kg",
        "lower(trim(payload_type)) AS type",
        "lower(trim(orbit)) AS plain_orbit",
        f"IF(mass_kg > 0, bigint(ln(mass_kg) * {_STEPS}), 0) AS own_sum",
        "IF(mass_kg > 0, 1, 0) AS own_count",
    )
    type_window = Window.partitionBy("type")
    group_stats, global_totals = materialize_with_metrics(
        features.groupBy(*group_keys)
        .agg(
            F.sum("own_sum").alias("group_sum"),
            F.sum("own_count").alias("group_count"),
            F.count("*").alias("rows"),
        )
        .withColumns(
            {
                f"type_{stat}": F.sum(f"group_{stat}").over(type_window)
                for stat in ("sum", "count")
            }
        ),
        **{
            name: F.coalesce(F.sum(name), F.lit(0))
            for name in ("group_sum", "group_count", "rows")
        },
    )
    mean = f"try_divide({global_totals['group_sum']}L - own_sum, {global_totals['group_count']}L - own_count)"
    for level in ("type", "group"):
        mean = f"({level}_sum - own_sum + {_PRIOR_PAYLOADS} * {mean}) / ({level}_count - own_count + {_PRIOR_PAYLOADS})"
    joined = SaltedRows(
        features, group_keys, ["payload_id"], global_totals["rows"]
    ).join(group_stats)
    return joined.selectExpr(
        "payload_id", "mass_kg", f"exp({mean} / {_STEPS}) AS estimated_mass_kg"
    )


def estimation_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the number of known masses and the error metrics of their estimates."""
    abs_error = F.abs(F.col("estimated_mass_kg") - F.col("mass_kg"))
    return estimates.filter("mass_kg > 0").agg(
        F.count("*").alias("known_masses"),
        F.avg(abs_error).alias("mean_absolute_error_kg"),
        F.percentile_approx(abs_error / F.col("mass_kg"), 0.5).alias(
            "median_relative_error"
        ),
    )


def impute_payload_mass(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an estimated mass for every payload, and an error report evaluated on the known masses."""
    output_dir = out or scratch_path(spark, "masses")
    estimates = estimated_masses(inputs.payload_records(spark, data_dir))
    estimates_table = PublishedTable(spark, f"{output_dir}/estimates", estimates.schema)
    estimates_table.replace(estimates)
    error_metrics = estimation_error(estimates_table.read())
    error_table = PublishedTable(spark, f"{output_dir}/error", error_metrics.schema)
    error_table.replace(error_metrics)
    logger.info(
        "Error of the estimated masses: %s", error_table.read().first().asDict()
    )
    return estimates_table.read()
