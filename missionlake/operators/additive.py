"""Additive models with one effect per level of each categorical feature, regardless of cardinality.

Rows with identical feature values are aggregated into weighted cells, and the model is fitted to those by
backfitting. Each step is one aggregation: it applies a ridge-penalized Newton update to every level of one feature
and also collects the statistics needed to update the intercept and slopes. The effects stay in DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_metrics

# Stop after this many sweeps over the categorical features, or once each one's mean step is below the tolerance.
_MAX_SWEEPS = 6
_CONVERGENCE_TOLERANCE = 0.03


@dataclass(frozen=True)
class Family:
    """A model family, which maps a ``score`` (the sum of all effects) to a ``prediction``.

    The first three fields are SQL expressions: ``start`` is the initial intercept computed over all cells,
    ``prediction`` is the inverse link function, and ``slope`` is its derivative with respect to the score.
    ``longest_step`` caps the change in score per step.
    """

    start: str
    prediction: str
    slope: str
    penalty: float
    longest_step: float


LOGISTIC = Family(
    start="ln((sum(label * weight) + 1) / (sum((1 - label) * weight) + 1))",
    prediction="1 / (1 + exp(-score))",
    slope="prediction * (1 - prediction)",
    penalty=2,
    longest_step=1,
)
LINEAR = Family(
    start="sum(label * weight) / sum(weight)",
    prediction="score",
    slope="1D",
    penalty=2,
    longest_step=inf,
)


class AdditiveModel:
    """A model of ``label``, a per-cell aggregate, on categorical (``traits``) and numeric (``trends``) features."""

    def __init__(
        self,
        rows: DataFrame,
        label: Column,
        traits: Sequence[str],
        trends: Sequence[str],
        family: Family,
    ) -> None:
        self._traits = traits
        self._terms = ["1D", *trends]
        self._family = family
        cells = rows.groupBy(*traits, *trends).agg(
            label.alias("label"), F.count("*").alias("weight")
        )
        self._cells, metrics = materialize_with_metrics(
            cells.withColumns({f"{feature}_effect": F.lit(0.0) for feature in traits}),
            size=F.count("*"),
            start=F.expr(family.start),
            reach=F.array(
                *(
                    F.expr(f"double(sum(abs({term}) * weight) / sum(weight))")
                    for term in self._terms
                )
            ),
        )
        self._size = metrics["size"]
        self._reach = metrics["reach"]
        self._coefficients = np.array([metrics["start"] or 0.0, *(0.0 for _ in trends)])
        for _ in range(_MAX_SWEEPS if self._size else 0):
            if max(map(self._improve, traits)) < _CONVERGENCE_TOLERANCE:
                break

    def predict(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Add a ``prediction`` column, which is null if the training data was empty.

        Unseen categories have zero effect. ``rows`` should be cheap to read.
        """
        if not self._size:
            return rows.withColumn("prediction", F.lit(None).cast("double"))
        joined = rows
        for feature in self._traits:
            effects = self._cells.select(feature, f"{feature}_effect").distinct()
            joined = SaltedRows(joined, [feature], rows.columns, row_count).join(
                effects, "left"
            )
        return self._predicted(joined).select(*rows.columns, "prediction")

    def _improve(self, feature: str) -> float:
        """Update one feature's effects, then the coefficients. Return the mean absolute step of the effects."""
        effect_col = f"{feature}_effect"
        penalty = self._family.penalty
        max_step = self._family.longest_step
        gradient_sql = "weight * (label - prediction)"
        hessian_sql = f"weight * {self._family.slope}"
        newton_step_sql = f"(sum({gradient_sql}) - {penalty} * max({effect_col})) / (sum({hessian_sql}) + {penalty})"
        steps = (
            self._predicted(self._cells)
            .groupBy(feature)
            .agg(F.expr(newton_step_sql).alias("step"))
        )
        updated_effect = F.col(effect_col) + F.greatest(
            F.least("step", F.lit(max_step)), F.lit(-max_step)
        )
        cells = SaltedRows(
            self._cells, [feature], self._cells.columns, self._size
        ).join(steps)
        cells, metrics = materialize_with_metrics(
            self._predicted(cells.withColumn(effect_col, updated_effect)),
            mean_step=F.expr("sum(weight * abs(step)) / sum(weight)"),
            pulls=F.array(
                *(F.expr(f"sum({gradient_sql} * {term})") for term in self._terms)
            ),
            stiffness=F.array(
                *(
                    F.expr(f"sum({hessian_sql} * {a} * {b})")
                    for a in self._terms
                    for b in self._terms
                )
            ),
        )
        # The intercept is effectively unpenalized; the slopes get the same ridge penalty as the effects.
        penalties = np.array([1e-9] + [penalty] * (len(self._terms) - 1))
        hessian = np.reshape(metrics["stiffness"], (len(penalties), -1)) + np.diag(
            penalties
        )
        step = np.linalg.solve(
            hessian, metrics["pulls"] - penalties * self._coefficients
        )
        self._coefficients += step / max(1, np.abs(step) @ self._reach / max_step)
        self._cells = cells.drop("step", "score", "prediction")
        return metrics["mean_step"]

    def _predicted(self, rows: DataFrame) -> DataFrame:
        score_terms = [
            f"{term} * {coefficient}D"
            for term, coefficient in zip(self._terms, self._coefficients)
        ]
        score_terms += [f"coalesce({feature}_effect, 0D)" for feature in self._traits]
        return rows.selectExpr(
            "*",
            f"{' + '.join(score_terms)} AS score",
            f"{self._family.prediction} AS prediction",
        )
