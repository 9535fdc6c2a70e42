"""Data quality profiling. These operators only report; they never modify or reject rows."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts, nan_to_null
from emberwatch.functions.text import is_full_match
from emberwatch.operators.frames import aggregate_rows, create_small_dataframe
from emberwatch.operators.joins import lookup_join, sieve
from emberwatch.operators.summaries import aggregate_by_dimension
from emberwatch.sources.scratch import materialize

# Caps the duplicate-key Bloom filter at a broadcast of about 10 MB, regardless of table size.
SIEVE_WORDS = 2**18


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and nullability without reading any rows."""
    columns = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, 1)
    ]
    result_schema = (
        "position int, column_name string, data_type string, is_nullable boolean"
    )
    return create_small_dataframe(df.sparkSession, columns, result_schema)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows`` and ``total_columns``."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(df.columns)).cast("long").alias("total_columns"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count ``missing`` (null or NaN) and ``present`` values per ``column_name`` in one pass."""
    return aggregate_rows(
        df,
        (
            {
                "column_name": name,
                "missing": F.count("*") - F.count(nan_to_null(df, name)),
                "present": F.count(nan_to_null(df, name)),
            }
            for name in columns or df.columns
        ),
    )


def key_profile(
    df: DataFrame, key: str, pattern: str, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Profile a string key column for completeness, uniqueness and format, overall or per group.

    Returns ``total_ids``, ``missing_ids``, ``unique_ids``, ``repeated_keys`` (null counts as one
    key), ``min_len``, ``max_len`` and ``non_conforming_ids`` (rows whose key does not fully match
    ``pattern``). Each entry in ``conditions`` adds a count of the rows whose key satisfies it.
    """
    key_counts = df.groupBy(*by, key).agg(F.count("*").alias("_rows"))
    conditions = {
        "non_conforming_ids": ~is_full_match(F.col(key), pattern),
        **conditions,
    }
    return key_counts.groupBy(*by).agg(
        sum_counts("_rows").alias("total_ids"),
        sum_counts(F.when(F.isnull(key), F.col("_rows"))).alias("missing_ids"),
        F.count(key).alias("unique_ids"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.min(F.length(key)).alias("min_len"),
        F.max(F.length(key)).alias("max_len"),
        *(
            sum_counts(F.when(condition, F.col("_rows"))).alias(name)
            for name, condition in conditions.items()
        ),
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``level`` (value as a string) in one pass."""
    counts = aggregate_by_dimension(df, columns, row_count=F.count("*"))
    return counts.withColumnRenamed("dimension", "column_name")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``column_name`` and ``level`` pairs, including null levels."""
    return level_counts(df, columns).drop("row_count")


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicated combinations of ``columns`` with their ``cnt``; nulls compare equal."""
    return df.groupBy(*columns).agg(F.count("*").alias("cnt")).filter(F.col("cnt") > 1)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each duplicated row once, with its number of occurrences in ``cnt``.

    Row hashes are counted first, so ``df`` is read twice. Rows with a unique hash cannot be
    duplicates, so a Bloom filter prunes them before the shuffle. Pass ``keys``, such as an ID, to
    count those columns instead; a query that already counts them can then reuse the shuffle.
    """
    keyed = df
    if not keys:
        # Maps cannot be hashed, and strings that are equal under a collation may hash differently.
        hashable_cols = [
            name for name, dtype in df.dtypes if not re.search("map<| collate ", dtype)
        ]
        keyed = df.withColumn("_key", F.xxhash64(F.struct(*hashable_cols)))
        keys = ["_key"]
    # Repartition so that no task holds both the Bloom filter and its counts in memory.
    duplicate_keys = find_duplicate_values(keyed, keys).repartition(F.xxhash64(*keys))
    candidates, _ = sieve(keyed, duplicate_keys, keys, SIEVE_WORDS)
    return find_duplicate_values(candidates, df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with their row count (``cnt``) and distinct row count (``versions``).

    Key hashes are counted first, so that only rows with duplicated keys are shuffled.
    """
    hashed = df.withColumn("_key", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        find_duplicate_values(hashed, ["_key"]).select("_key")
    )
    candidates = lookup_join(hashed, duplicate_hashes, ["_key"], "left_semi")
    version_counts = candidates.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = version_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("cnt"), F.count("*").alias("versions")
    )
    return key_counts.filter(F.col("cnt") > 1)


def count_range_violations(df: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Count ``below``, ``above`` and ``in_range`` values per ``column_name``; bounds are inclusive.

    Null and NaN values count as ``missing``, not as violations.
    """
    return aggregate_rows(
        df,
        (
            {
                "column_name": name,
                "below": F.count_if(nan_to_null(df, name) < low),
                "above": F.count_if(nan_to_null(df, name) > high),
                "in_range": F.count_if(nan_to_null(df, name).between(low, high)),
                "missing": F.count_if(nan_to_null(df, name).isNull()),
            }
            for name, (low, high) in ranges.items()
        ),
    )
