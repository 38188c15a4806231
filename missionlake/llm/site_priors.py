"""Hierarchical empirical Bayes priors for each document, estimated from other documents with the same host and path.

At each level, a site's rate is the mean over its documents, shrunk toward the parent's rate by a pseudo-count. The
pseudo-count is estimated from the between-site variance in excess of sampling noise. When sites barely differ, it is
large and the level has no effect. A site with few documents always stays close to its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import (
    materialize_with_count,
    materialized,
    materialize_with_metrics,
)

_WEAKEST, _STRONGEST = 1.0, 2.0**50
# Clip priors so that a document's own evidence can always outweigh its site's prior.
_MIN_PRIOR = 0.01


def with_priors(
    df: DataFrame,
    row_count: int,
    levels: Sequence[str],
    prob_cols: Sequence[str],
    content: str,
) -> DataFrame:
    """Add a ``<column>_prior`` column for each of ``prob_cols``. ``df`` should be cheap to re-read.

    ``levels`` lists the hierarchy columns from the top down. Each prior excludes the row's own probability
    (leave-one-out), and a null level falls back to the parent's rate. Statistics cover all rows, but are
    deduplicated by ``content`` within each path so that copies of a page do not count as extra evidence.
    """
    deduped_df = materialized(
        df.groupBy(*levels, content).agg(*(F.max(col).alias(col) for col in prob_cols))
    )
    sites_df, priors = _compute_posteriors(deduped_df, levels, prob_cols)
    joined_df = (
        df
        if sites_df is None
        else SaltedRows(df, levels, df.columns, row_count).join(sites_df)
    )
    clipped_priors = (
        F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR)).alias(
            f"{col}_prior"
        )
        for col, prior in priors.items()
    )
    return joined_df.select(*df.columns, *clipped_priors)


def _compute_posteriors(
    df: DataFrame, levels: Sequence[str], prob_cols: Sequence[str]
) -> tuple[DataFrame | None, dict[str, Column]]:
    """Return leaf-level site statistics and, per probability column, the prior expression for rows joined to them."""
    aggs = [F.count("*").alias("n"), *(F.sum(col).alias(col) for col in prob_cols)]
    square_aggs = (F.sum(F.col(col) ** 2).alias(f"{col}_squares") for col in prob_cols)
    totals = df.agg(*aggs, *square_aggs).first()
    row_count = totals["n"]
    priors = {
        col: F.lit(((totals[col] or 0) + 1) / (row_count + 2)) for col in prob_cols
    }
    # Parent-level sites, with the aggregates of that level and all its ancestors.
    parents_df = None
    for depth in range(len(levels)):
        agg_cols = {name: f"{name}_{depth}" for name in ("n", *prob_cols)}
        sites_df = (
            df.groupBy(*levels[: depth + 1]).agg(*aggs).withColumnsRenamed(agg_cols)
        )
        if parents_df is None:
            parent_aggs = {
                name: F.lit(totals[name]).cast("double") for name in agg_cols
            }
        else:
            sites_df, site_count = materialize_with_count(sites_df)
            sites_df = SaltedRows(
                sites_df, levels[:depth], [levels[depth]], site_count
            ).join(parents_df)
            parent_aggs = {name: F.col(f"{name}_{depth - 1}") for name in agg_cols}
        size = F.col(agg_cols["n"])
        fraction = size / parent_aggs["n"]
        moment_aggs = {
            "sites": F.count("*"),
            "freedom": F.sum(1 - fraction),
            "weight": F.sum(size * (1 - fraction)),
        }
        for col in prob_cols:
            mean = F.col(agg_cols[col]) / size
            moment_aggs[f"{col}_explained"] = F.sum(size * mean**2)
            moment_aggs[f"{col}_between"] = F.sum(
                size * (mean - parent_aggs[col] / parent_aggs["n"]) ** 2
            )
        parents_df, moments = materialize_with_metrics(sites_df, **moment_aggs)
        for col, prior in priors.items():
            strength = _estimate_prior_strength(
                row_count, totals[f"{col}_squares"], moments, col
            )
            posterior = (F.col(agg_cols[col]) - F.col(col) + strength * prior) / (
                size - 1 + strength
            )
            priors[col] = F.when(F.col(levels[depth]).isNull(), prior).otherwise(
                posterior
            )
    return parents_df, priors


def _estimate_prior_strength(
    row_count: int, sum_squares: float, moments: dict, prob_col: str
) -> float:
    """Estimate the ratio of within-site to between-site variance using the one-way ANOVA method of moments."""
    if row_count <= moments["sites"] or not moments["weight"]:
        return _STRONGEST
    within_var = max(sum_squares - moments[f"{prob_col}_explained"], 0) / (
        row_count - moments["sites"]
    )
    between_var = (
        moments[f"{prob_col}_between"] - moments["freedom"] * within_var
    ) / moments["weight"]
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 0
        else _STRONGEST
    )
