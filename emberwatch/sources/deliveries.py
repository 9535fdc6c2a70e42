"""Parse incoming CSV files line by line so that a malformed record cannot corrupt adjacent ones.

The operators take a DataFrame of ``file_name``, ``line_no`` and ``line_text``. Spark's CSV reader
rounds numbers that exceed the declared scale and tolerates unescaped quotes. A load must reject
both, so record structure and values are validated with regular expressions before casting.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from emberwatch.functions.text import ascii_lower, is_full_match
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.ordering import with_presorted_row_number

LOADED = "loaded"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching time and stack usage linear for fields of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path``, numbering lines from 1 within each file.

    ``file_name`` is the full path, since files in different folders may share a name.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_presorted_row_number(lines, F.col("block"), by=["file_name"])
    return numbered_lines.select(
        "file_name", F.col("row_no").alias("line_no"), "line_text"
    )


def list_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_no``, line count (``lines``) and ``checksum``."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.count("*").alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line_text")).alias("checksum"),
    )


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's ``header``, lowercased and with spaces replaced by underscores.

    ``files`` must be a materialized file listing.
    """
    header_candidates = lines.selectExpr(
        "file_name", "line_no AS header_no", "line_text AS header"
    )
    headers = lookup_join(header_candidates, files, ["file_name", "header_no"])
    header = F.translate(
        _strip_carriage_return(F.col("header")), " " + _BYTE_ORDER_MARK, "_"
    )
    return headers.withColumn("header", ascii_lower(header))


def header_matches_schema(header: Column, schema: StructType) -> Column:
    """Check whether a header lists exactly the schema's columns in order, optionally quoted."""
    return is_full_match(
        header, ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in schema.names)
    )


def extract_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header of each file in the materialized ``headers``."""
    return (
        lookup_join(lines, headers, ["file_name"])
        .withColumn("line_text", _strip_carriage_return(F.col("line_text")))
        .filter((F.col("line_no") > F.col("header_no")) & (F.col("line_text") != ""))
    )


def parse_records(lines: DataFrame, schema: StructType, header_ok: Column) -> DataFrame:
    """Parse each record into a ``status`` and, if the status is ``loaded``, its typed values.

    The other statuses, in order of precedence, are ``bad_header``, ``bad_shape`` (wrong field
    count, unescaped or unclosed quote) and ``bad_value`` (a field does not fit its type exactly).
    """
    line_cols = ["file_name", "line_no", "line_text"]
    split_df = lines.select(
        *line_cols,
        header_ok.alias("_header_ok"),
        _split_fields("line_text").alias("_split"),
    )
    unquoted_df = split_df.select(
        *line_cols,
        "_header_ok",
        F.array_size("_split").eqNullSafe(len(schema)).alias("_shape_ok"),
        *(
            _unquote(F.get("_split", i)).alias(f"_text_{name}")
            for i, name in enumerate(schema.names)
        ),
    )
    typed_df = unquoted_df.withColumns(
        {
            field.name: _typed(F.col(f"_text_{field.name}"), field.dataType)
            for field in schema
        }
    )
    status = F.when(~F.col("_header_ok"), "bad_header").when(
        ~F.col("_shape_ok"), "bad_shape"
    )
    for name in schema.names:
        status = status.when(F.isnotnull(f"_text_{name}") & F.isnull(name), "bad_value")
    return typed_df.withColumn("status", status.otherwise(LOADED)).select(
        *line_cols,
        "status",
        *(
            F.when(F.col("status") == LOADED, F.col(name)).alias(name)
            for name in schema.names
        ),
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _split_fields(col_name: str) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    line = F.col(col_name)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(line, f"{_FIELD}(?:,{_FIELD})*+"), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _typed(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or would be rounded."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        is_full_match(text, _pattern_for_type(data_type)), text.try_cast(data_type)
    )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, IntegralType):
        return "-?[0-9]++"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]++(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}+0*+)?"
    raise TypeError(f"delivered files cannot hold a {data_type.simpleString()} column")
