"""Hold-out evaluation of predictions, computed in one aggregation.

Rows with a null prediction (cold reader or book) are not scored; they count
in ``n_test`` only.  RMSE, rounded accuracy and one minus RMSE are null when
nothing was scored, never a division error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import round_half_away


def drop_cold(predictions: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Keep rows that were scored (both sides had factors)."""
    return predictions.where(F.col(prediction).isNotNull())


def with_rounded(predictions: DataFrame, prediction: str = "prediction", rounded: str = "rounded_prediction") -> DataFrame:
    return predictions.withColumn(rounded, round_half_away(prediction))


def exact_hits(predictions: DataFrame, label: str = "label", rounded: str = "rounded_prediction") -> DataFrame:
    """Rows whose rounded prediction equals the label as numbers."""
    return predictions.where(F.col(rounded) == F.col(label))


def _metric_columns(label: str, prediction: str) -> dict[str, Column]:
    scored = F.col(prediction).isNotNull()
    err2 = F.pow(F.col(prediction) - F.col(label), 2)
    n_scored = F.count_if(scored)
    sse = F.sum(F.when(scored, err2))
    hits = F.count_if(scored & (round_half_away(prediction) == F.col(label)))
    rmse = F.sqrt(F.try_divide(sse, n_scored))
    return {
        "n_test": F.count(F.lit(1)),
        "n_scored": n_scored,
        "n_exact": hits,
        "rmse": rmse,
        "accuracy": F.try_divide(hits, n_scored).cast("double"),
        "one_minus_rmse": F.lit(1.0) - rmse,
    }


def evaluate(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_test, n_scored, n_exact, rmse, accuracy, one_minus_rmse."""
    cols = _metric_columns(label, prediction)
    return predictions.agg(*[c.alias(name) for name, c in cols.items()])
