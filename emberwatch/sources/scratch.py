"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from emberwatch.sources.files import Location, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors.

    It may be unset only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = OwnedFolder(Location(spark, tempfile.gettempdir()), "emberwatch")
        sc.setCheckpointDir(temp_folder.path)
        temp_folder.remove_at_exit()
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    Parquet is used rather than ``checkpoint()`` because it allows column pruning on later reads.
    The files are deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    folder = OwnedFolder(shared_folder(df.sparkSession), "scratch")
    df.write.parquet(folder.path)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data that this thread materialized inside the block.

    This prevents streaming jobs from accumulating temporary files.
    """
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
