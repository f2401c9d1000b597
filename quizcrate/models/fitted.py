"""Result type and scoring helper shared by the models."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A model's ``predictions`` for all rows and a small ``report`` of evaluation metrics."""

    predictions: DataFrame
    report: DataFrame

    def logged(self, model_name: str) -> DataFrame:
        """Log the report and return the predictions."""
        for row in self.report.collect():
            log.info("%s: %s", model_name, row.asDict())
        return self.predictions


def linear_score(
    feature_cols: Iterable[str], coefficients: Iterable[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, so scoring needs no feature vectors or model object."""
    return sum(
        (col(name) * float(weight) for name, weight in zip(feature_cols, coefficients)),
        lit(intercept),
    )
