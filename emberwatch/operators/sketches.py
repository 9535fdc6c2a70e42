"""Single-pass approximate aggregates using fixed-size mergeable sketches, with no row shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers use 16 kB and give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A frequent-items sketch with m counters has an error of at most _COUNTER_ERROR * rows / m.
_COUNTER_ERROR = 3.5
_MERGE_GROUPS = 256


def approximate_quantiles(
    column: Column | str, probabilities: Sequence[float]
) -> Column:
    """Aggregate to an array of approximate quantiles, one observed value per probability."""
    probability_array = F.expr(
        f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
    )
    return F.percentile_approx(column, probability_array, QUANTILE_ACCURACY)


def distinct_sketch(column: str, where: Column | None = None) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch."""
    condition = F.isnotnull(column) if where is None else F.isnotnull(column) & where
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(column)), DISTINCT_PRECISION)


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate stored sketches into an estimated distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def heavy_hitters(df: DataFrame, item: Column, min_share: float) -> DataFrame:
    """Find the non-null items that account for at least ``min_share`` of the non-null rows.

    Returns ``item``, ``estimated_rows`` and the exact ``total_rows``. An item's share is never
    underestimated and is overestimated by at most ``min_share / 2``, so there are no false
    negatives and no item below ``min_share / 2`` is reported. Partial sketches are merged in two
    stages so that no single task receives all of them.
    """
    num_counters = math.ceil(2 * _COUNTER_ERROR / min_share)
    max_items = math.ceil(2 / min_share)
    partial_sketches = (
        df.select(item.alias("item"))
        .filter(F.isnotnull("item"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Without a grouping key, a task with no rows would emit an empty sketch, which Spark rejects.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")),
            "total_rows",
        )
        .filter(F.col("count") / F.col("total_rows") >= min_share)
        .select("item", F.col("count").alias("estimated_rows"), "total_rows")
    )
