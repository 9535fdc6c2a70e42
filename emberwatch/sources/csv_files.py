"""Read and write CSV exports that round-trip losslessly.

Null is written as an empty field and the empty string as ``""``. Embedded quotes are escaped by
doubling, backslashes are literal, and whitespace is preserved.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.operators.ordering import with_presorted_row_number
from emberwatch.session import shuffle_partitions

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, the parser defaults this to NUL and drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads part numbers to five digits; beyond that, file names no longer sort in partition order.
MAX_ORDERED_FILES = 100_000


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``columns`` to a new folder of CSV files, each with a header.

    With ``order_by``, rows are globally sorted when the files are read in file name order.
    """
    if order_by and shuffle_partitions(df.sparkSession) > MAX_ORDERED_FILES:
        df = df.repartitionByRange(MAX_ORDERED_FILES, *order_by).sortWithinPartitions(
            *order_by
        )
    elif order_by:
        df = df.orderBy(*order_by)
    df.select(*(columns or df.columns)).write.options(**_DIALECT, lineSep="\n").csv(
        path
    )


def get_reader_options() -> dict:
    """Return CSV reader options that fail fast on a header mismatch or a malformed record.

    Multiline fields make files non-splittable, so large tables should be supplied as many files.
    """
    return {
        **_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
        # An unquoted empty field is always null. A sentinel that appears in no file prevents
        # Spark from also reading quoted empty strings as null.
        "nullValue": uuid4().hex,
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. If ``schema`` is omitted, infer it in an extra pass."""
    reader = spark.read.options(**get_reader_options())
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export and add a 1-based ``row_no`` that runs across files in file name order."""
    df = read_csv(spark, path, schema)
    return with_presorted_row_number(df, F.col("_metadata.file_name")).select(
        "row_no", *schema.names
    )
