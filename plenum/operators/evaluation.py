"""Fault-detection evaluation: thresholding, truth alignment, confusion counts,
rates and losses, all as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-15

RATE_COLUMNS = [
    "accuracy",
    "precision",
    "recall",
    "f1",
    "specificity",
    "false_positive_rate",
    "false_negative_rate",
]


def binarize(score: str | Column, threshold: float = 0.5) -> Column:
    """1 where score >= threshold, else 0; NULL and NaN give 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull() & ~F.isnan(s) & (s >= threshold), 1).otherwise(0)


def nan_to_null(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x), x)


def align(predictions: DataFrame, truth: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Attach the truth of the scored row; each prediction matches at most one row."""
    return predictions.join(truth, on, how)


def _loss(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def confusion(
    df: DataFrame,
    keys: list[str],
    predicted: str = "predicted",
    actual: str = "actual",
    probability: str | None = None,
    losses: bool = False,
) -> DataFrame:
    """Per group tp, fp, tn, fn over rows whose truth is exactly 0 or 1.

    With `losses`, also cross_entropy of the 0/1 predictions (the thresholded
    loss) and, given `probability`, log_loss of the raw probabilities over rows
    where it is present.
    """
    y, p = F.col(actual), F.col(predicted)
    counted = df.where(y.isin(0, 1))
    aggs = [
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (y == 0), 1)).alias("tn"),
        F.count(F.when((p == 0) & (y == 1), 1)).alias("fn"),
    ]
    if losses:
        aggs.append(F.avg(_loss(p.cast("double"), y)).alias("cross_entropy"))
        if probability is not None:
            prob = F.col(probability)
            aggs.append(F.avg(F.when(prob.isNotNull() & ~F.isnan(prob), _loss(prob, y))).alias("log_loss"))
    return counted.groupBy(*keys).agg(*aggs)


def rates(counts: DataFrame) -> DataFrame:
    """Add accuracy (NULL on an empty group) and six rates that are 0 on a zero denominator."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a, F.when(b != 0, b)), F.lit(0.0))

    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return counts.select(
        "*",
        F.try_divide(tp + tn, F.when(tp + fp + tn + fn != 0, tp + fp + tn + fn)).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        ratio(tn, tn + fp).alias("specificity"),
        ratio(fp, fp + tn).alias("false_positive_rate"),
        ratio(fn, fn + tp).alias("false_negative_rate"),
    )


def metrics(
    df: DataFrame,
    keys: list[str],
    predicted: str = "predicted",
    actual: str = "actual",
    probability: str | None = None,
    losses: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Counts, rates and (optionally) losses per group, in that column order.

    `groups`, if given, holds the `keys` of all groups wanted; those without rows count 0.
    """
    counts = confusion(df, keys, predicted, actual, probability, losses)
    if groups is not None:
        counts = groups.join(counts, keys, "left").fillna(0, ["tp", "fp", "tn", "fn"])
    c = rates(counts)
    loss_cols = [x for x in ("cross_entropy", "log_loss") if x in c.columns]
    return c.select(*keys, "tp", "fp", "tn", "fn", *RATE_COLUMNS, *loss_cols)
