"""Single-pass ordinary least squares (OLS) regression with standard errors."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.numbers import is_floating
from emberwatch.operators.cleaning import complete_cases
from emberwatch.operators.frames import create_small_dataframe

# Relative tolerance for treating a pivot as zero, to allow for floating-point rounding error.
_FLOATING_TOLERANCE = Fraction(1, 10**12)

_RESULT_SCHEMA = (
    "term string, coefficient double, std_error double, n bigint, r_squared double"
)

Matrix = list[list[Fraction]]


def least_squares(df: DataFrame, predictors: Sequence[str], target: str) -> DataFrame:
    """Fit OLS and return ``coefficient``, ``std_error``, ``n`` and ``r_squared`` per ``term``.

    The terms are ``intercept`` and the predictors. Spark computes the cross-product matrix, and
    the normal equations are solved in exact rational arithmetic. The estimates are null if the
    solution is not unique, no residual degrees of freedom remain, or the target is constant.
    """
    columns = [*predictors, target]
    terms = ["intercept", *predictors]
    products = _cross_products(complete_cases(df, columns), columns)
    n = int(products[0][0])
    has_floats = any(is_floating(df, name) for name in columns)
    tolerances = [
        row[i] * (_FLOATING_TOLERANCE if has_floats else 0)
        for i, row in enumerate(products)
    ]

    rows = [(term, None, None, n, None) for term in terms]
    if n > len(terms):
        ss_total = products[-1][-1] - products[0][-1] ** 2 / n
        swept = _sweep(products, len(terms), tolerances)
        if swept and ss_total > tolerances[-1]:
            ss_residual = max(swept[-1][-1], 0)
            variance = ss_residual / (n - len(terms))
            r_squared = float(1 - ss_residual / ss_total)
            rows = [
                (
                    term,
                    float(swept[i][-1]),
                    math.sqrt(variance * swept[i][i]),
                    n,
                    r_squared,
                )
                for i, term in enumerate(terms)
            ]
    return create_small_dataframe(df.sparkSession, rows, _RESULT_SCHEMA)


def _cross_products(df: DataFrame, columns: Sequence[str]) -> Matrix:
    """Compute the cross-product (Gram) matrix of an intercept column and ``columns``.

    Duplicates are counted first, so the slow, exact decimal arithmetic runs once per distinct row.
    """
    counts_df = df.groupBy(*columns).agg(
        F.count("*").cast("decimal(19,0)").alias("_rows")
    )
    factors = [F.lit(1), *map(F.col, columns)]
    pairs = list(combinations_with_replacement(range(len(factors)), 2))
    sums = counts_df.agg(
        *(F.sum(F.col("_rows") * factors[i] * factors[j]) for i, j in pairs)
    ).first()
    products = [[Fraction(0)] * len(factors) for _ in factors]
    for (i, j), total in zip(pairs, sums):
        products[i][j] = products[j][i] = Fraction(total or 0)
    return products


def _sweep(
    products: Matrix, num_terms: int, tolerances: Sequence[Fraction]
) -> Matrix | None:
    """Apply the sweep operator to the first ``num_terms`` pivots.

    In the result, the leading block is the inverse of X'X, the last column holds the coefficients,
    and the last entry is the residual sum of squares. Returns None if a pivot is zero within
    tolerance.
    """
    matrix = [list(row) for row in products]
    for k in range(num_terms):
        pivot = matrix[k][k]
        if pivot <= tolerances[k]:
            return None
        matrix[k][k] = Fraction(1)
        matrix[k] = [entry / pivot for entry in matrix[k]]
        for i, row in enumerate(matrix):
            if i != k:
                factor, row[k] = row[k], Fraction(0)
                matrix[i] = [
                    entry - factor * pivot_row_entry
                    for entry, pivot_row_entry in zip(row, matrix[k])
                ]
    return matrix
