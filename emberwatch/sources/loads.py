"""Incremental file ingestion that produces the same records as a full reload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.operators.frames import union_all
from emberwatch.operators.joins import lookup_join
from emberwatch.sources import deliveries
from emberwatch.sources.files import Location
from emberwatch.sources.scratch import materialize
from emberwatch.sources.store import UPSERTED, Layer, Workspace, plan_compaction

_RAW, _QUARANTINE = "raw", "quarantine"
_FILE_MANIFEST_SCHEMA = (
    "file_name string, lines long, checksum long, load_no int, is_reloaded boolean"
)
_RECORD_METADATA_SCHEMA = (
    "file_name string, line_no long, status string, line_text string, load_no int"
)


class IncrementalLoader:
    """Load files incrementally into a raw table and quarantine invalid records.

    Records and the file manifest are committed atomically, so retrying an interrupted run creates
    no duplicates. A modified file is reloaded in full, since its header may also have changed, and
    the new load supersedes the previous one.
    """

    def __init__(self, out: Workspace, schema: StructType, name: str = "loads"):
        self._result = out.result(name)
        self._schema = schema
        self._stored = StructType(
            [*StructType.fromDDL(_RECORD_METADATA_SCHEMA), *schema]
        )

    def raw(self) -> DataFrame:
        records = self._records(_RAW, self._result.layers(), self._files())
        return records.select("file_name", "line_no", "status", *self._schema.names)

    def quarantine(self) -> DataFrame:
        records = self._records(_QUARANTINE, self._result.layers(), self._files())
        return records.select("file_name", "line_no", "status", "line_text")

    def load(self, lines: DataFrame) -> None:
        """Load new and modified files. Records from files removed at the source are retained."""
        previous_manifest = self._files()
        latest_version = self._result.newest()
        load_no = F.lit(latest_version.number + 1 if latest_version else 1)
        changed_files = materialize(
            deliveries.list_files(lines)
            .join(previous_manifest, ["file_name", "lines", "checksum"], "left_anti")
            .join(
                previous_manifest.selectExpr("file_name", "true AS is_reloaded"),
                "file_name",
                "left",
            )
            .withColumn("load_no", load_no)
        )
        new_line_count = changed_files.agg(F.sum("lines")).first()[0]
        if not new_line_count:
            return
        unchanged_files = previous_manifest.join(
            changed_files, "file_name", "left_anti"
        )
        manifest = unchanged_files.union(
            changed_files.select(previous_manifest.columns)
        )
        retained_layers, layers_to_compact, total_rows = plan_compaction(
            self._result.layers(), new_line_count
        )

        def write_version(folder: Location) -> list[Layer]:
            existing_dfs = [
                self._records(table, layers_to_compact, manifest)
                for table in (_RAW, _QUARANTINE)
            ]
            parsed_df = self._parse(lines, changed_files).withColumn("load_no", load_no)
            records = union_all([*existing_dfs, parsed_df])
            target_table = F.when(F.col("status") == deliveries.LOADED, _RAW).otherwise(
                _QUARANTINE
            )
            records.withColumn("table", target_table).write.partitionBy(
                "table"
            ).parquet(folder.path)
            manifest.write.parquet((folder / "files").path)
            return [*retained_layers, Layer(folder.name, total_rows)]

        self._result.commit(write_version, UPSERTED)

    def _parse(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        header_ok = deliveries.header_matches_schema(
            F.col("header"), self._schema
        ).alias("header_ok")
        header_checks = deliveries.with_headers(files, lines).select(
            "file_name", "header_no", header_ok
        )
        records = deliveries.extract_records(lines, materialize(header_checks))
        parsed_df = deliveries.parse_records(records, self._schema, F.col("header_ok"))
        rejected_text = F.when(F.col("status") != deliveries.LOADED, F.col("line_text"))
        return parsed_df.withColumn("line_text", rejected_text)

    def _files(self) -> DataFrame:
        return self._read(
            "files",
            self._result.layers()[-1:],
            StructType.fromDDL(_FILE_MANIFEST_SCHEMA),
        )

    def _records(
        self, table: str, layers: Sequence[Layer], manifest: DataFrame
    ) -> DataFrame:
        """Read records from ``layers``, excluding any superseded by a later load of their file."""
        records = self._read(f"table={table}", layers, self._stored)
        reloaded_files = manifest.filter("is_reloaded").selectExpr(
            "file_name", "load_no AS latest"
        )
        if not layers or reloaded_files.isEmpty():
            return records
        joined_df = lookup_join(records, reloaded_files, ["file_name"], "left")
        return joined_df.filter("latest IS NULL OR latest = load_no").select(
            records.columns
        )

    def _read(
        self, subfolder: str, layers: Sequence[Layer], schema: StructType
    ) -> DataFrame:
        candidates = (Layer(f"{layer.path}/{subfolder}") for layer in layers)
        existing_layers = [
            layer for layer in candidates if (self._result.folder / layer.path).exists()
        ]
        return self._result.read_layers(existing_layers, schema)
