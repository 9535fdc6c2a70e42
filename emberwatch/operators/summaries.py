"""Counts, shares and means, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.numbers import (
    exact_mean,
    exact_sum,
    is_floating,
    nan_to_null,
    ratio,
    rounded_ratio,
)
from emberwatch.operators.frames import aggregate_rows, inline_rows
from emberwatch.operators.ordering import ascending

OVERALL = "all"


def rounded_mean(df: DataFrame, column: str, places: int | None) -> Column:
    """Aggregate to the mean, rounded once half away from zero unless ``places`` is None."""
    if places is None:
        return exact_mean(df, column)
    if is_floating(df, column):
        return F.round(exact_mean(df, column), places)
    return rounded_ratio(exact_sum(df, column), F.count(column), places)


def summary_stats(df: DataFrame, columns: Sequence[str], places: int = 4) -> DataFrame:
    """Return ``min_val``, ``avg_val``, ``max_val`` and the value count ``n`` per ``metric``."""
    return aggregate_rows(
        df,
        (
            {
                "metric": name,
                "min_val": F.round(F.min(nan_to_null(df, name)), places).cast("double"),
                "avg_val": rounded_mean(df, name, places),
                "max_val": F.round(F.max(nan_to_null(df, name)), places).cast("double"),
                "n": F.count(nan_to_null(df, name)),
            }
            for name in columns
        ),
    )


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the ``row_count`` per distinct value of a column, sorted by value with nulls last.

    ``weight`` is an optional column of frequency weights.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    return (
        df.groupBy(column).agg(row_count.alias("row_count")).orderBy(*ascending(column))
    )


def class_share(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return each value's ``row_count``, ``share`` and ``pct``, most frequent first.

    ``share`` ranges from 0 to 1, and ``pct`` is rounded to 2 decimal places.
    """
    counts = value_counts(df, column, weight)
    total = counts.agg(F.sum("row_count")).scalar()
    return (
        counts.withColumn("_total", total)
        .select(
            column,
            "row_count",
            ratio("row_count", "_total").alias("share"),
            rounded_ratio(100 * F.col("row_count"), "_total", 2).alias("pct"),
        )
        .orderBy(F.desc("row_count"), *ascending(column))
    )


def class_balance(df: DataFrame, label: str, weight: str | None = None) -> DataFrame:
    """Return each class's ``share`` of the labelled rows, largest first."""
    return class_share(df.filter(F.isnotnull(label)), label, weight).select(
        label, "share"
    )


def group_mean(
    df: DataFrame, by: str, value: str, order: str = "value", places: int | None = 4
) -> DataFrame:
    """Return ``avg_<value>`` per group.

    Sorts by descending mean if ``order="value"``, or by group key if ``order="key"``.
    """
    mean_col = f"avg_{value}"
    sort_orders = {
        "value": [F.desc_nulls_last(mean_col), *ascending(by)],
        "key": ascending(by),
    }
    if order not in sort_orders:
        raise ValueError(f"order must be 'value' or 'key', not {order!r}")
    return (
        df.groupBy(by)
        .agg(rounded_mean(df, value, places).alias(mean_col))
        .orderBy(*sort_orders[order])
    )


def aggregate_by_dimension(
    df: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
    include_overall: bool = False,
    **aggs: Column,
) -> DataFrame:
    """Compute counts and sums per ``dimension`` and ``level`` (its value as a string) in one pass.

    Rows are pre-aggregated by all dimensions, so only the aggregates are exploded per dimension.
    ``include_overall`` adds a total row whose dimension and level are both ``all``.
    """
    grouped = df.groupBy(*by, *dimensions).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    levels = [
        {"dimension": name, "level": F.col(name).cast("string")} for name in dimensions
    ]
    if include_overall:
        levels.append({"dimension": OVERALL, "level": OVERALL})
    return (
        grouped.select(*by, inline_rows(levels), *aggs)
        .groupBy(*by, "dimension", "level")
        .agg(*(F.sum(name).alias(name) for name in aggs))
    )


def level_means(df: DataFrame, dimensions: Sequence[str], value: str) -> DataFrame:
    """Return the value count ``n`` and unrounded ``mean`` per ``dimension`` and ``level``."""
    levels = aggregate_by_dimension(
        df, dimensions, n=F.count(nan_to_null(df, value)), total=exact_sum(df, value)
    )
    return levels.select("dimension", "level", "n", ratio("total", "n").alias("mean"))


def compute_cube_totals(
    df: DataFrame, dimensions: Sequence[str], **aggs: Column
) -> DataFrame:
    """Compute counts and sums for every grouping set of the dimensions, listed in ``sliced_by``.

    The cube runs on the finest-grain aggregates, so the input rows are aggregated only once.
    """
    grouped = df.groupBy(*dimensions).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube = grouped.cube(*dimensions).agg(
        grouping_set.alias("sliced_by"), *(F.sum(name).alias(name) for name in aggs)
    )
    sliced_by = F.when(F.col("sliced_by") == "", OVERALL).otherwise(F.col("sliced_by"))
    return cube.select(sliced_by.alias("sliced_by"), *dimensions, *aggs)
