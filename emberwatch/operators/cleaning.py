"""Row filtering, validation and labelling."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.dates import month_name
from emberwatch.functions.numbers import decimal_literal, nan_to_null
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.profiling import find_duplicate_values
from emberwatch.sources.scratch import materialize

HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.filter(nan_to_null(df, name).isNotNull())
    return df


def with_month_name(df: DataFrame, date_column: str, output_column: str) -> DataFrame:
    return df.withColumn(output_column, month_name(date_column))


def with_risk_label(
    df: DataFrame, column: str, threshold: float | Decimal, output_column: str = "risk"
) -> DataFrame:
    """Label values at or above the threshold ``High Risk``, and all others ``Low Risk``."""
    is_high = nan_to_null(df, column) >= decimal_literal(threshold)
    return df.withColumn(output_column, F.when(is_high, HIGH_RISK).otherwise(LOW_RISK))


def with_binary_target(
    df: DataFrame, column: str, positive_value: object, output_column: str
) -> DataFrame:
    """Add a column that is 1 where ``column`` equals ``positive_value``, else 0."""
    return df.withColumn(
        output_column, F.col(column).eqNullSafe(positive_value).cast("int")
    )


def first_matching_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that matches each row, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def drop_rows_with_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep only the rows whose key occurs exactly once.

    Keys must be non-null. They are counted in a separate pass, so ``df`` is read twice.
    """
    duplicate_keys = materialize(find_duplicate_values(df, [key]).select(key))
    return lookup_join(df, duplicate_keys, [key], "left_anti").select(df.columns)


def with_rejection_reason(
    df: DataFrame, rules: Mapping[str, Column], key: str, repeated: str
) -> DataFrame:
    """Add a ``reason`` column with the name of the first matching rule, or null for valid rows.

    Otherwise valid rows that share a key with one another get ``repeated`` as their reason.
    """
    validated = df.withColumn("reason", first_matching_reason(rules))
    duplicate_keys = materialize(
        find_duplicate_values(validated.filter(F.isnull("reason")), [key])
    )
    joined = lookup_join(
        validated, duplicate_keys.withColumnRenamed("cnt", "_repeats"), [key], "left"
    )
    reason = F.coalesce("reason", F.when(F.isnotnull("_repeats"), repeated))
    return joined.select(*df.columns, reason.alias("reason"))
