"""Read inputs from a data folder (``<table>.parquet`` or ``<table>.csv``) or a source override."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.schema import INPUT_TABLES
from emberwatch.sources.csv_files import read_csv, get_reader_options
from emberwatch.sources.files import Location

CATALOG = "catalog:"


@dataclass(frozen=True)
class Inputs:
    """A default data folder, with per-table source overrides in ``elsewhere``.

    An override is ``catalog:<name>``, or the path to a Parquet or CSV file or folder.
    """

    folder: str
    elsewhere: Mapping[str, str]


Data = str | Inputs


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types, then select the declared columns in schema order."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(schema.names)


def read_table(spark: SparkSession, data_dir: Data, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    (source_type, source), schema = (
        _resolve_source(spark, data_dir, table),
        INPUT_TABLES[table],
    )
    if source_type == "csv":
        return read_csv(spark, source, schema)
    df = spark.table(source) if source_type == CATALOG else spark.read.parquet(source)
    return require_columns(df, schema)


def read_stream(
    spark: SparkSession, data_dir: Data, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming DataFrame with its declared schema."""
    (source_type, source), schema = (
        _resolve_source(spark, data_dir, table),
        INPUT_TABLES[table],
    )
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_type == CATALOG:
        return require_columns(reader.table(source), schema)
    if source_type == "csv":
        reader = reader.options(**get_reader_options())
    # A streaming file source requires a folder or a glob, so convert a single file path to a glob.
    path = (
        f"{source[:-1]}{{{source[-1]}}}"
        if Location(spark, source).is_file()
        else source
    )
    return reader.schema(schema).format(source_type).load(path)


def fingerprint(spark: SparkSession, data_dir: Data, table: str) -> int:
    """Compute a table fingerprint for change detection. Catalog tables require a full scan."""
    source_type, source = _resolve_source(spark, data_dir, table)
    if source_type != CATALOG:
        return files_fingerprint(spark, source)
    df = read_table(spark, data_dir, table)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return int(df.agg(F.sum(row_hash.cast("decimal(38,0)"))).first()[0] or 0)


def files_fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _resolve_source(spark: SparkSession, data_dir: Data, table: str) -> tuple[str, str]:
    """Return a table's source type and its path or catalog name."""
    inputs = data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir, {})
    source = inputs.elsewhere.get(table)
    if source and source.startswith(CATALOG):
        return CATALOG, source.removeprefix(CATALOG)
    paths = (
        [source]
        if source
        else [f"{inputs.folder}/{table}.{ext}" for ext in ("parquet", "csv")]
    )
    for location in (Location(spark, path) for path in paths):
        if location.exists():
            return ("csv" if _contains_csv(location) else "parquet"), location.path
    raise FileNotFoundError(f"there is no {table} table at {' or '.join(paths)}")


def _contains_csv(location: Location) -> bool:
    if location.name.endswith((".csv", ".parquet")):
        return location.name.endswith(".csv")
    return any(name.endswith(".csv") for name in location.names())
