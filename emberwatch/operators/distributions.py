"""Exact quantiles, outlier fences, ranks and histograms.

All are computed from value counts. Map-side aggregation before the shuffle reduces a trillion
scores on a 0 to 10 scale to about a hundred rows. Decimal columns use decimal arithmetic, so values
exactly on a fence or bin edge are always classified correctly.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts, decimal_literal, nan_to_null, ratio
from emberwatch.operators.frames import inline_rows, create_small_dataframe, union_all
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.slices import running_sum, scan_value_counts, group_aggregate
from emberwatch.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5


def unpivot_metrics(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``metric`` (the column name) and ``value``, dropping nulls."""
    metric_rows = inline_rows(
        {"metric": name, "value": nan_to_null(df, name)} for name in columns
    )
    return df.select(*id_columns, metric_rows).filter(F.isnotnull("value"))


def count_metric_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``rows`` per group, ``metric`` and non-null ``value``.

    ``weight`` names an optional frequency weight column.
    """
    unpivoted = unpivot_metrics(df, columns, [*by, weight] if weight else by)
    row_count = F.sum(weight) if weight else F.count("*")
    return unpivoted.groupBy(*by, "metric", "value").agg(row_count.alias("rows"))


def with_cumulative_counts(
    value_counts: DataFrame, group_columns: Sequence[str], value: str = "value"
) -> DataFrame:
    """Add ``through``, the inclusive cumulative row count per group, and the group size ``n``."""
    return scan_value_counts(
        value_counts,
        group_columns,
        value,
        through=running_sum("rows"),
        n=group_aggregate(F.sum, "rows"),
    )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n`` and the exact quantiles for each group and ``metric`` with non-null values.

    The p quantile is linearly interpolated at position p * (n - 1) of the sorted values.
    """
    return _quantiles_from_counts(
        count_metric_values(df, columns, by), [*by, "metric"], probabilities
    )


def _quantiles_from_counts(
    value_counts: DataFrame,
    group_columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, F.col("value")))

    def compute_quantile(probability: float) -> Column:
        position = decimal_literal(probability) * (F.col("n") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position % 1) * (upper - lower)

    return (
        with_cumulative_counts(value_counts, group_columns)
        .groupBy(*group_columns, "n")
        .agg(*(compute_quantile(p).alias(name) for name, p in probabilities.items()))
    )


def _compute_outlier_fences(value_counts: DataFrame, factor: float) -> DataFrame:
    """Compute Tukey fences. The result has one row per metric, so it is safe to broadcast."""
    iqr = F.col("q3") - F.col("q1")
    margin = decimal_literal(factor) * iqr
    return _quantiles_from_counts(value_counts, ["metric"], QUARTILES).withColumns(
        {
            "iqr": iqr,
            "lower_bound": F.col("q1") - margin,
            "upper_bound": F.col("q3") + margin,
        }
    )


def compute_box_plot_stats(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = FENCE_FACTOR,
    weight: str | None = None,
) -> DataFrame:
    """Compute quartiles, outlier fences, box-plot whiskers and outlier counts per ``metric``.

    Fences are ``factor`` times the IQR beyond the quartiles; a value on a fence is not an outlier.
    Whiskers extend to the most extreme non-outlier but never end inside the box. A column with no
    values gets zero counts and null statistics.
    """
    value_counts = count_metric_values(df, columns, weight=weight)
    value, row_count = F.col("value"), F.col("rows")
    is_low = value < F.col("lower_bound")
    is_high = value > F.col("upper_bound")
    stats = {
        **{
            name: F.max(name)
            for name in (*QUARTILES, "iqr", "lower_bound", "upper_bound")
        },
        "whisker_low": F.least(F.min(F.when(~is_low, value)), F.max("q1")),
        "whisker_high": F.greatest(F.max(F.when(~is_high, value)), F.max("q3")),
    }
    counts_with_fences = value_counts.join(
        F.broadcast(_compute_outlier_fences(value_counts, factor)), "metric"
    )
    all_metrics = create_small_dataframe(df.sparkSession, zip(columns), "metric string")
    return (
        union_all([counts_with_fences, all_metrics])
        .groupBy("metric")
        .agg(
            sum_counts(row_count).alias("n"),
            *(stat.cast("double").alias(name) for name, stat in stats.items()),
            sum_counts(F.when(is_low, row_count)).alias("low_outliers"),
            sum_counts(F.when(is_high, row_count)).alias("high_outliers"),
        )
    )


def find_outliers(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Return ``metric``, ``measured`` and ``side`` (low or high) for values strictly beyond a fence."""
    fences = _compute_outlier_fences(count_metric_values(df, columns), factor)
    value = F.col("value")
    side = F.when(value < F.col("lower_bound"), "low").when(
        value > F.col("upper_bound"), "high"
    )
    return (
        unpivot_metrics(df, columns, id_columns)
        .join(F.broadcast(fences), "metric")
        .select(*id_columns, "metric", value.alias("measured"), side.alias("side"))
        .filter(F.isnotnull("side"))
    )


def histogram(
    df: DataFrame, column: str, bins: int, marker: float | Decimal | None = None
) -> DataFrame:
    """Compute an equal-width histogram over the column's range, including empty bins.

    Returns a one-based ``bin_no``, ``bin_low``, ``bin_high``, ``rows`` and ``holds_marker``. Bins
    include their lower edge; the last bin includes both edges. The range of a constant column is
    padded by 0.5 on each side.
    """
    value_counts = count_metric_values(df, [column])
    counts_with_range = scan_value_counts(
        value_counts,
        ["metric"],
        "value",
        low=group_aggregate(F.min, "value"),
        high=group_aggregate(F.max, "value"),
    )
    low, high = F.col("low"), F.col("high")
    padding = F.when(low == high, decimal_literal(0.5)).otherwise(decimal_literal(0))

    def assign_bin(value: Column) -> Column:
        bin_index = F.least(
            F.floor((value - low) * bins / (high - low)) + 1, F.lit(bins)
        )
        return F.when(value.between(low, high), bin_index.cast("int"))

    def compute_bin_edge(edge_index: Column) -> Column:
        return (low * bins + (high - low) * edge_index).cast("double") / bins

    bin_counts = (
        counts_with_range.withColumns({"low": low - padding, "high": high + padding})
        .groupBy("low", "high", assign_bin(F.col("value")).alias("bin_no"))
        .agg(F.sum("rows").alias("rows"))
        .groupBy("low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "rows"))).alias(
                "by_bin"
            )
        )
    )
    bin_no = F.col("bin_no")
    marker_bin = F.lit(None) if marker is None else assign_bin(decimal_literal(marker))
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "bin_no",
        compute_bin_edge(bin_no - 1).alias("bin_low"),
        compute_bin_edge(bin_no).alias("bin_high"),
        F.coalesce(F.try_element_at("by_bin", bin_no), F.lit(0)).alias("rows"),
        bin_no.eqNullSafe(marker_bin).alias("holds_marker"),
    )


def compute_peer_ranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute ``peers`` (the group size), ``peers_below`` and ``peers_above`` per group and value."""
    value_counts = df.groupBy(*by, value).agg(F.count("*").alias("rows"))
    return with_cumulative_counts(value_counts, by, value).select(
        *by,
        value,
        F.col("n").alias("peers"),
        (F.col("through") - F.col("rows")).alias("peers_below"),
        (F.col("n") - F.col("through")).alias("peers_above"),
    )


def with_peer_rank(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rank rows within their peer group, using a lookup join on the value to avoid sorting them.

    ``df`` is read twice and must have no nulls in ``by`` or ``value``.
    """
    return lookup_join(df, materialize(compute_peer_ranks(df, by, value)), [*by, value])


def compute_drift(
    df: DataFrame, baseline: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean``, ``baseline_mean`` and ``ks_distance`` per group and ``metric``.

    The Kolmogorov-Smirnov distance is the maximum difference between the two empirical CDFs. It
    occurs at or just before one of the group's own values, so only those points are evaluated.
    """
    value_counts = materialize(count_metric_values(df, columns, by))
    row_count = F.col("rows")
    all_values = union_all(
        [count_metric_values(baseline, columns), value_counts.select("metric", "value")]
    )
    baseline_counts = scan_value_counts(
        all_values.groupBy("metric", "value").agg(
            sum_counts(row_count).alias("base_rows")
        ),
        ["metric"],
        "value",
        base_through=running_sum("base_rows"),
        base_n=group_aggregate(F.sum, "base_rows"),
        base_total=group_aggregate(F.sum, F.col("base_rows") * F.col("value")),
    )
    cum_count = F.col("through")
    base_cum_count = F.col("base_through")
    cdf_diff_at = ratio(cum_count, "n") - ratio(base_cum_count, "base_n")
    cdf_diff_before = ratio(cum_count - row_count, "n") - ratio(
        base_cum_count - F.col("base_rows"), "base_n"
    )
    return (
        with_cumulative_counts(value_counts, [*by, "metric"])
        .join(baseline_counts, ["metric", "value"])
        .groupBy(*by, "metric")
        .agg(
            F.sum(row_count).alias("n"),
            ratio(F.sum(row_count * F.col("value")), F.sum(row_count)).alias("mean"),
            F.max(ratio("base_total", "base_n")).alias("baseline_mean"),
            F.max(F.greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_before))).alias(
                "ks_distance"
            ),
        )
    )
