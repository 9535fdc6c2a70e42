"""Helpers for running streaming queries over the currently available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberwatch.sources.scratch import scratch_scope
from emberwatch.sources.store import Workspace


def process_available_files(
    writer: DataStreamWriter, out: Workspace, name: str
) -> None:
    """Process every file that arrived since the stream's last checkpoint, then stop."""
    checkpoint = out.folder / "checkpoints" / name
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that cleans up scratch files after each micro-batch."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
