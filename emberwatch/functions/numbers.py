"""Sums, means and ratios whose value does not depend on how the rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, DoubleType, FloatType, ShortType

# A decimal of this precision has under 200,000 distinct values, and a sum of 9e13 fits in a long.
SMALL_DECIMAL_DIGITS = 5


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def decimal_literal(number: float | Decimal) -> Column:
    """Build a decimal literal from the number's string form, to keep decimal arithmetic exact."""
    return F.lit(Decimal(str(number)))


def is_floating(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, (FloatType, DoubleType))


def is_low_cardinality_type(df: DataFrame, col_name: str) -> bool:
    """Check whether the column's data type guarantees that its distinct values fit in one task."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, DecimalType):
        return data_type.precision <= SMALL_DECIMAL_DIGITS
    return isinstance(data_type, (ByteType, ShortType))


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    column = F.col(col_name)
    return F.when(~F.isnan(column), column) if is_floating(df, col_name) else column


def exact_sum(df: DataFrame, col_name: str, where: Column | None = None) -> Column:
    """Return an aggregate that sums a column of ``df``, optionally filtered by ``where``.

    Spark widens a decimal sum's precision by only ten digits, which can overflow at a trillion
    rows. Low-precision decimals are summed as unscaled integers instead.
    """
    data_type = df.schema[col_name].dataType
    value = (
        nan_to_null(df, col_name)
        if where is None
        else F.when(where, nan_to_null(df, col_name))
    )
    if not isinstance(data_type, DecimalType):
        return F.sum(value)
    if not is_low_cardinality_type(df, col_name):
        return F.sum(value.cast(DecimalType(38, data_type.scale)))
    unscaled_sum = F.sum(to_unscaled_value(value, data_type.scale))
    return unscaled_sum.cast("decimal(19,0)") * F.lit(
        Decimal(1).scaleb(-data_type.scale)
    )


def to_unscaled_value(column: Column | str, scale: int) -> Column:
    """Convert a decimal of up to 15 digits to its unscaled integer, e.g. 6.5 to 65 at scale 1."""
    return F.rint(as_column(column).cast("double") * 10**scale).cast("long")


def exact_mean(df: DataFrame, col_name: str, where: Column | None = None) -> Column:
    """Return a mean aggregate as a double. Spark's ``avg`` keeps only four extra decimal places."""
    value = (
        nan_to_null(df, col_name)
        if where is None
        else F.when(where, nan_to_null(df, col_name))
    )
    return ratio(exact_sum(df, col_name, where), F.count(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    half_even: bool = False,
) -> Column:
    """Divide an exact sum or count by a count and round once, half away from zero by default.

    The division keeps 20 decimal places, enough to distinguish an exact tie from nearby values
    for any realistic count.
    """
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(24,6)"), as_column(denominator)
    )
    return (F.bround if half_even else F.round)(quotient, scale).cast("double")


def clamp(column: Column, low: float, high: float) -> Column:
    """Clamp values to [low, high], preserving nulls."""
    return F.when(column < low, low).when(column > high, high).otherwise(column)


def sum_counts(column: Column | str) -> Column:
    """Return an aggregate that sums partial counts, giving 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))
