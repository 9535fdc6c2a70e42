"""Evaluation metrics for binary classification.

``label`` and ``prediction`` name 0/1 columns, with 1 as the positive class. Each row counts as one
case unless ``weight`` names a frequency weight column.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts, ratio_or_zero, rounded_ratio
from emberwatch.operators.frames import inline_rows

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

METRICS = ("accuracy", "precision", "recall", "f1")


def count_where(condition: Column, weight: str | None = None) -> Column:
    """Return an aggregate expression that counts the cases matching ``condition``."""
    return (
        sum_counts(F.when(condition, F.col(weight)))
        if weight
        else F.count_if(condition)
    )


def confusion_sums(
    label: str, prediction: str, weight: str | None = None
) -> dict[str, Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return {
        cell: count_where(
            (F.col(label) == actual) & (F.col(prediction) == predicted), weight
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }


def confusion_counts(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    aggregates = confusion_sums(label, prediction, weight)
    return df.groupBy(*by).agg(*(expr.alias(cell) for cell, expr in aggregates.items()))


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``cases`` for all four (label, prediction) pairs per group, including zero counts."""
    cells = inline_rows(
        {label: actual, prediction: predicted, "cases": F.col(cell)}
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(df, label, prediction, by, weight).select(*by, cells)


def _metric_fractions() -> dict[str, tuple[Column, Column]]:
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "false_alarm_rate": (fp, fp + tn),
    }


def with_metrics(counts: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add classification metrics to the output of ``confusion_counts``.

    Adds ``cases``, ``positives``, ``flagged``, ``flagged_pct`` (one decimal place), ``accuracy``,
    ``precision``, ``recall``, ``f1`` and ``false_alarm_rate``. Undefined rates default to 0. If
    ``decimals`` is set, rates are rounded half to even.
    """

    def compute_rate(
        numerator: Column, denominator: Column, decimals: int | None
    ) -> Column:
        if decimals is None:
            return ratio_or_zero(numerator, denominator)
        return F.coalesce(
            rounded_ratio(numerator, denominator, decimals, half_even=True), F.lit(0.0)
        )

    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return counts.withColumns(
        {
            "cases": tp + fp + fn + tn,
            "positives": tp + fn,
            "flagged": tp + fp,
            "flagged_pct": compute_rate(100 * (tp + fp), tp + fp + fn + tn, 1),
            **{
                name: compute_rate(*fraction, decimals)
                for name, fraction in _metric_fractions().items()
            },
        }
    )


def bootstrap_intervals(
    counts: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Compute bootstrap confidence intervals per group and ``metric``, skipping undefined metrics.

    Returns the denominator ``n``, ``estimate``, ``ci_low`` and ``ci_high``. When cases are
    resampled with replacement, the number of successes in a rate's n trials is binomial, so the
    bootstrap percentiles can be derived from ``confusion_counts`` without resampling. They are
    approximated with the Cornish-Fisher expansion, which accounts for the binomial's skewness.
    """
    fractions = _metric_fractions()
    rates = counts.select(
        *by,
        inline_rows(
            {"metric": m, "hits": fractions[m][0], "n": fractions[m][1]}
            for m in metrics
        ),
    ).filter(F.col("n") > 0)
    successes, n = F.col("hits"), F.col("n")
    p = successes / n

    def approx_binomial_quantile(z: float) -> Column:
        return F.rint(
            successes + z * F.sqrt(successes * (1 - p)) + (z * z - 1) * (1 - 2 * p) / 6
        )

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    has_variance = (successes > 0) & (successes < n)
    low = F.when(
        has_variance,
        F.least(F.greatest(approx_binomial_quantile(-z), F.lit(0)), successes),
    ).otherwise(successes)
    high = F.when(
        has_variance, F.greatest(F.least(approx_binomial_quantile(z), n), successes)
    ).otherwise(successes)
    return rates.select(
        *by,
        "metric",
        n,
        p.alias("estimate"),
        (low / n).alias("ci_low"),
        (high / n).alias("ci_high"),
    )
