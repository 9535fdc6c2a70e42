"""DataFrame construction and reshaping helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, preserving their order when written."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def inline_rows(rows: Iterable[Mapping]) -> Column:
    """Build a generator expression with one row per mapping of names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in r.items())) for r in rows
    ]
    return F.inline(F.array(*structs))


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping]) -> DataFrame:
    """Compute several labelled rows of aggregates in one pass over ``df``, even if it is empty."""
    return df.select(inline_rows(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_results(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
