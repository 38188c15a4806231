"""Detect launches that pass validation but are outliers for their rocket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.json_values import let
from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_count
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

# The fleet's weight in a rocket's baseline is 1 at the first sample and decays by this factor with each further one.
_FLEET_DECAY = 0.5
# A value is an outlier if it falls outside its rocket's typical range by more than this multiple of the spread.
_OUTLIER_SPREAD_FACTOR = 3
# Minimum ratio of the upper to the lower delay quartile, so the bounds do not collapse when most delays are equal.
_MIN_DELAY_SPREAD = 1.25
# Baseline name -> (SQL expression for its values, percentiles to compute).
_BASELINE_SPECS = {
    "masses": ("IF(mass > 0, mass, NULL)", (50, 95)),
    "delays": ("IF(delay > 0, delay, NULL)", (25, 50, 75)),
    "core_counts": ("cores", (5, 50, 95)),
}


def unusual_launches(launches: DataFrame) -> DataFrame:
    """Return one row per launch and finding, with its ``value``, the rocket's ``typical`` value and the ``bound``.

    * ``too_heavy``: the mass is far above the rocket's 95th percentile.
    * ``weightless``: payloads are listed, but their known masses sum to zero or less.
    * ``delay_too_short``, ``delay_too_long``: the delay is outside Tukey's outer fences on a log scale.
    * ``fired_after_launch``: the static fire is dated at or after the launch.
    * ``odd_core_count``: the core count is outside the rocket's 5th to 95th percentile range.

    Baselines use quantiles so that they are robust to the outliers being detected. A rocket's baseline starts
    at the fleet baseline and converges to its own as samples accumulate; ``rocket_values`` is the rocket's
    own sample size.
    """
    metric_aliases = {
        "total_mass_kg": "mass",
        "launch_delay_seconds": "delay",
        "core_count": "cores",
    }
    metrics, row_count = materialize_with_count(
        select_launch_columns(
            launches, "id", "name", "rocket", *metric_aliases
        ).withColumnsRenamed(metric_aliases)
    )
    summaries = [
        _quantile_summary(value_sql, percentiles).alias(name)
        for name, (value_sql, percentiles) in _BASELINE_SPECS.items()
    ]
    fleet_baseline = metrics.agg(F.struct(*summaries)).scalar()
    baselines = (
        metrics.groupBy("rocket")
        .agg(*summaries)
        .withColumn("fleet", fleet_baseline)
        .selectExpr(
            "rocket",
            f"{_blended_baseline_sql('masses', 'own * power(common / own, share)')} AS masses",
            f"{_blended_baseline_sql('delays', 'own * power(common / own, share)')} AS delays",
            f"{_blended_baseline_sql('core_counts', 'round(own + share * (common - own))')} AS core_counts",
            *(f"{name}.size AS n_{name}" for name in _BASELINE_SPECS),
        )
    )
    margin = f"power(greatest(delays[2] / delays[0], {_MIN_DELAY_SPREAD}), {_OUTLIER_SPREAD_FACTOR})"
    with_bounds = (
        SaltedRows(metrics, ["rocket"], ["id"], row_count)
        .join(baselines)
        .selectExpr(
            "*",
            f"masses[1] + {_OUTLIER_SPREAD_FACTOR} * greatest(masses[1] - masses[0], masses[0] / 10) AS heaviest",
            f"delays[0] / {margin} AS shortest",
            f"delays[2] * {margin} AS longest",
            "IF(cores < core_counts[0], core_counts[0], core_counts[2]) AS core_bound",
        )
    )
    findings = with_bounds.selectExpr(
        "id",
        "name",
        "rocket",
        """stack(6,
            'too_heavy', mass > heaviest, mass, masses[0], heaviest, n_masses,
            'weightless', mass <= 0, mass, masses[0], 0D, n_masses,
            'delay_too_short', delay > 0 AND delay < shortest, double(delay), delays[1], shortest, n_delays,
            'delay_too_long', delay > longest, double(delay), delays[1], longest, n_delays,
            'fired_after_launch', delay <= 0, double(delay), delays[1], 0D, n_delays,
            'odd_core_count', cores NOT BETWEEN core_counts[0] AND core_counts[2], double(cores),
                core_counts[1], core_bound, n_core_counts
        ) AS (finding, is_found, value, typical, bound, rocket_values)""",
    )
    return findings.filter("is_found").drop("is_found")


def _quantile_summary(value_sql: str, percentiles: tuple[int, ...]) -> Column:
    """Aggregate values into their ``size`` and ``quantiles``, clamping ranks to avoid the extremes of small samples."""
    sample_size = F.count(F.expr(value_sql))
    all_quantiles = F.percentile_approx(
        F.expr(value_sql).cast("double"), [percent / 100 for percent in range(101)]
    )
    min_percentile = F.least(
        F.floor(F.try_divide(F.lit(100), sample_size)) + 1, F.lit(50)
    )
    quantiles = (
        F.get(
            all_quantiles,
            F.greatest(min_percentile, F.least(F.lit(p), 100 - min_percentile)).cast(
                "int"
            ),
        )
        for p in percentiles
    )
    return F.struct(sample_size.alias("size"), F.array(*quantiles).alias("quantiles"))


def _blended_baseline_sql(name: str, blend_sql: str) -> str:
    """Build baseline SQL. ``blend_sql`` mixes rocket (``own``) and fleet (``common``) quantiles by fleet ``share``."""
    quantiles_sql = f"zip_with({name}.quantiles, fleet.{name}.quantiles, (own, common) -> coalesce({blend_sql}, common))"
    return let("share", f"power({_FLEET_DECAY}, {name}.size - 1)", quantiles_sql)


def detect_unusual_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored launches whose mass, delay or hardware is implausible for their rocket, for manual review."""
    return unusual_launches(inputs.raw_launches(spark, data_dir))
