"""Calibrate class scores into probabilities that match observed class frequencies.

Class-balanced training overestimates rare classes, and too few boosting rounds leave the model
underconfident. A multinomial logistic regression on unweighted holdout scores corrects both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

# Just enough regularization to keep the coefficients finite when the classes are separable.
PENALTY = 1e-4

# Round the coefficients because their last digits vary with task completion order.
DIGITS = 5


@dataclass(frozen=True)
class Calibration:
    """Multinomial logistic calibration, with one ``coefficients`` row and intercept per label."""

    labels: Sequence[int]
    coefficients: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    @classmethod
    def from_weights(cls, class_weights: Mapping[int, float]) -> Calibration:
        """Build a calibration that only corrects for class weights and needs no holdout data."""
        intercepts = -np.log(list(class_weights.values()))
        return cls(
            list(class_weights),
            np.eye(len(class_weights)).tolist(),
            intercepts.tolist(),
        )

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration | None:
        """Fit on a materialized DataFrame of ``scores`` and ``label``; return None if empty."""
        labels = sorted(
            row.label for row in scored.select("label").distinct().collect()
        )
        if len(labels) < 2:
            return cls(labels, [[]], [0.0]) if labels else None
        examples = scored.select(
            array_to_vector("scores").alias("features"),
            (array_position(lit(labels), col("label")) - 1).alias("label"),
        )
        model = LogisticRegression(family="multinomial", regParam=PENALTY).fit(examples)
        params = (model.coefficientMatrix, model.interceptVector)
        return cls(
            labels, *(param.toArray().round(DIGITS).tolist() for param in params)
        )

    def probabilities(self, scores_col: str, n_labels: int) -> Column:
        """Convert the class scores in ``scores_col`` to a probability array indexed by label.

        Labels are zero-based. Any label not seen during calibration has probability 0.
        """

        def logit_sql(coefficients: Sequence[float], intercept: float) -> str:
            terms = [
                f"{coef!r}D * {scores_col}[{k}]" for k, coef in enumerate(coefficients)
            ]
            return " + ".join([f"{intercept!r}D", *terms])

        logits = dict(
            zip(self.labels, map(logit_sql, self.coefficients, self.intercepts))
        )

        def softmax(logit: str) -> str:
            return f"1 / ({' + '.join(f'exp({other} - ({logit}))' for other in logits.values())})"

        probs = [
            softmax(logits[label]) if label in logits else "0D"
            for label in range(n_labels)
        ]
        return expr(f"array({', '.join(probs)})")
