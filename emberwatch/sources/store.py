"""Versioned result storage with atomic commits.

Overwriting a folder deletes the old files before the new ones exist, so a failed job would leave
readers with no data. Instead, each write goes to a new version folder and becomes visible only
once its commit marker exists::

    <output folder>/<result>/000002-<tag>-<random>/part-...
    <output folder>/<result>/000002-<tag>-<random>/_COMMITTED

A version is a full snapshot unless its tag marks it as incremental, in which case it lists the
folders that make up the result. Each result supports one writer at a time. Versions written by
earlier runs are never deleted.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberwatch.sources.csv_files import write_csv
from emberwatch.sources.files import Location, OwnedFolder
from emberwatch.sources.scratch import shared_folder

# Version tags: full snapshot (the default), append, and upsert by key.
WHOLE = "whole"
APPENDED = "appended"
UPSERTED = "upserted"

_COMMITTED = "_COMMITTED"
_SCHEMA = "_schema.json"
_LAYERS = "_layers.json"
_VERSION_NAME = re.compile(r"(?P<number>\d+)-(?P<tag>\w+)-[0-9a-f]{32}")


class Layer(NamedTuple):
    """A data folder holding some of one bucket's rows. Its path is relative to the result."""

    path: str
    rows: int = 0
    bucket: int = 0


def plan_compaction(
    layers: Sequence[Layer], row_count: int
) -> tuple[Sequence[Layer], Sequence[Layer], int]:
    """Return the layers to retain, those to compact with the new rows, and the merged row count.

    A layer is compacted once newer rows, including the ``row_count`` incoming ones, reach half its
    size. This keeps the layer count low and rewrites each row only a logarithmic number of times
    as batches accumulate.
    """
    num_retained = len(layers)
    while num_retained and layers[num_retained - 1].rows <= 2 * row_count:
        num_retained -= 1
        row_count += layers[num_retained].rows
    return layers[:num_retained], layers[num_retained:], row_count


@dataclass(frozen=True)
class Version:
    """A committed version of a stored result."""

    number: int
    tag: str
    folder: Location

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads((self.folder / _SCHEMA).read_text()))

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema()).parquet(self.folder.path)

    def layers(self) -> list[Layer]:
        """Return the layers that make up the result as of this version, oldest first."""
        if self.tag not in (APPENDED, UPSERTED):
            return [Layer(self.folder.name)]
        return [
            Layer(*entry) for entry in json.loads((self.folder / _LAYERS).read_text())
        ]

    def needed_folders(self) -> set[str]:
        return {
            self.folder.name,
            *(layer.path.partition("/")[0] for layer in self.layers()),
        }


def write_parquet(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as Parquet with a schema sidecar file, so even an empty result is readable."""
    df.write.partitionBy(*partition_by).parquet(folder.path)
    write_schema(df.schema, folder)


def write_schema(schema: StructType, folder: Location) -> None:
    (folder / _SCHEMA).create(schema.json())


class StoredResult:
    """A versioned table, export or model."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._written: dict[str, OwnedFolder] = {}

    def newest_first(self) -> Iterator[Version]:
        for match in self._version_names():
            folder = self.folder / match[0]
            if (folder / _COMMITTED).exists():
                yield Version(int(match["number"]), match["tag"], folder)

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        version = self.newest()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been committed under {self.folder.path}"
            )
        return version

    def layers(self) -> list[Layer]:
        latest = self.newest()
        return latest.layers() if latest else []

    def superseded(self) -> list[str]:
        """Return the paths of older version folders that are unreferenced and safe to expire."""
        if not (latest := self.newest()):
            return []
        older_folders = {
            match[0]
            for match in self._version_names()
            if int(match["number"]) < latest.number
        }
        return [
            (self.folder / name).path
            for name in sorted(older_folders - latest.needed_folders())
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table. If ``schema`` is given, a table with no commits reads as empty."""
        latest = self.newest() if schema else self.current()
        if latest and latest.tag == UPSERTED:
            raise ValueError(
                f"{self.folder.path} holds upserts; read it through its own class"
            )
        return self.read_layers(
            latest.layers() if latest else [], schema or latest.schema()
        )

    def read_layers(self, layers: Sequence[Layer], schema: StructType) -> DataFrame:
        paths = (f"{self.folder.path}/{layer.path}" for layer in layers)
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        write_fn: Callable[[Location], Sequence[Layer] | None],
        tag: str = WHOLE,
        version_number: int | None = None,
    ) -> Version:
        """Call ``write_fn`` on a new folder, then commit that folder as the latest version.

        For an incremental version, ``write_fn`` may return the result's updated list of layers.
        If it returns ``None``, the new folder is appended to the existing layers.
        """
        if version_number is None:
            latest = self.newest()
            version_number = latest.number + 1 if latest else 1
        folder = OwnedFolder(self.folder, f"{version_number:06d}-{tag}")
        layers = write_fn(folder)
        if tag in (APPENDED, UPSERTED):
            active_layers = (
                [*self.layers(), Layer(folder.name)] if layers is None else layers
            )
            (folder / _LAYERS).create(json.dumps(active_layers))
        (folder / _COMMITTED).create()
        self._written[folder.name] = folder
        return Version(version_number, tag, folder)

    def discard_own_versions(self, *retained_versions: Version) -> None:
        """Delete the versions this instance wrote, except those ``retained_versions`` reference."""
        for name in set(self._written).difference(
            *map(Version.needed_folders, retained_versions)
        ):
            self._written.pop(name).remove()

    def notes(self, kind: str) -> list[str]:
        """Return the metadata values of the given kind, which apply to all versions.

        Each value is a short string, hex-encoded in the name of an empty marker file.
        """
        name_parts = (name.partition("-") for name in self.folder.names())
        return [
            bytes.fromhex(encoded).decode()
            for prefix, _, encoded in name_parts
            if prefix == f"_{kind}"
        ]

    def add_note(self, kind: str, text: str) -> None:
        if text not in self.notes(kind):
            (self.folder / f"_{kind}-{text.encode().hex()}").create()

    def _version_names(self) -> list[re.Match]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, self.folder.names()))
        return sorted(matches, key=lambda match: -int(match["number"]))


class Workspace:
    """A job's output folder, defaulting to a new folder under the shared checkpoint folder.

    Every version that the workspace commits carries its tag, which identifies the source data.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, tag: str = WHOLE
    ):
        self.spark = spark
        self.tag = tag
        self.folder = (
            Location(spark, output_dir)
            if output_dir
            else OwnedFolder(shared_folder(spark), "output")
        )

    def result(self, name: str) -> StoredResult:
        return StoredResult(self.folder / name)

    def path(self, name: str) -> str:
        """Return the path to the latest version of a result."""
        return self.result(name).current().folder.path

    def read(self, name: str) -> DataFrame:
        return self.result(name).read()

    def is_current(self, *names: str) -> bool:
        """Check whether the latest version of every named result has this workspace's tag."""
        versions = (self.result(name).newest() for name in names)
        return all(
            version is not None and version.tag == self.tag for version in versions
        )

    def commit(self, name: str, write_fn: Callable[[Location], None]) -> Version:
        result = self.result(name)
        version = result.commit(write_fn, self.tag)
        for catalog_name in result.notes("catalog"):
            self._point_view(catalog_name, version.folder.path)
        return version

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a Parquet table and return a DataFrame backed by the new version."""
        return self.commit(
            name, lambda folder: write_parquet(df, folder, partition_by)
        ).read()

    def replace_csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        columns: Sequence[str] | None = None,
    ) -> str:
        """Replace a CSV export and return the path to its output folder."""
        version = self.commit(
            name, lambda folder: write_csv(df, folder.path, order_by, columns)
        )
        return version.folder.path

    def publish_in_catalog(self, name: str, catalog_name: str) -> None:
        """Register a catalog view that is updated whenever any job replaces the table."""
        self._point_view(catalog_name, self.path(name))
        self.result(name).add_note("catalog", catalog_name)

    def _point_view(self, catalog_name: str, path: str) -> None:
        path = path.replace("`", "``")
        view = ".".join(
            f"`{part.replace('`', '``')}`" for part in catalog_name.split(".")
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
        )
