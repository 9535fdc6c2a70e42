"""Top-k, latest-per-key and row numbering without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.functions.numbers import nan_to_null
from emberwatch.operators.joins import lookup_join
from emberwatch.sources.scratch import materialize


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last; strings sort by code point."""
    return [F.asc_nulls_last(column) for column in columns]


def top_k(df: DataFrame, by: str, ties: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by non-null ``by``, with ``row_no``; ``ties`` lists tiebreakers."""
    sort_keys = [F.desc(by), *ascending(*ties)]
    top_rows = df.filter(nan_to_null(df, by).isNotNull()).orderBy(*sort_keys).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    pivot: Mapping | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task shuffles only one row per key.

    ``pivot`` maps output column names to values of the last key column. If given, the result has
    one row per combination of the other keys, with each value's latest row as a struct (or null).
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*order_by, *value_cols))
    if pivot:
        *group_keys, pivot_key = keys
        return (
            df.groupBy(*group_keys)
            .pivot(pivot_key, list(pivot.values()))
            .agg(latest_row)
            .toDF(*group_keys, *pivot)
        )
    # This aggregation sorts by key. IDs share long prefixes, so a leading hash speeds up the sort.
    latest_df = df.groupBy(F.hash(*keys), *keys).agg(latest_row.alias("_latest"))
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based ``row_no`` per group, sorted by ``order_by``, and group size ``group_rows``.

    The sort uses range partitioning, so even a very large group is spread evenly across tasks.
    """
    return with_presorted_row_number(
        df.orderBy(*by, *order_by), F.spark_partition_id(), by
    )


def with_presorted_row_number(
    df: DataFrame, partition_id: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no`` and ``group_rows`` to rows that are already sorted.

    ``partition_id`` identifies a row's partition, such as its file, and must sort in the desired
    order. A group's rows in each partition must be contiguous within a single task. Positions are
    materialized before counting, so executor loss cannot change them.
    """
    # Wrap the group columns in a struct to make the join below null-safe.
    group_key = F.struct(*by) if by else F.lit(0)
    indexed = materialize(
        df.withColumns(
            {"_part": partition_id, "_position": F.monotonically_increasing_id()}
        )
    ).withColumn("_group", group_key)
    partition_stats = indexed.groupBy("_group", "_part").agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    group_window = Window.partitionBy("_group")
    offsets = partition_stats.select(
        "_group",
        "_part",
        (F.sum("rows").over(group_window.orderBy("_part")) - F.col("last")).alias(
            "_shift"
        ),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    return lookup_join(indexed, offsets, ["_group", "_part"]).select(
        *df.columns,
        (F.col("_position") + F.col("_shift")).alias("row_no"),
        "group_rows"
    )
