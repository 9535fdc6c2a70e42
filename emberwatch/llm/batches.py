"""Helpers for processing Arrow batches of text within a task, using bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SPACE = ord(" ")
BATCH_BYTES = 2**22

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Spark's default is 64 MB. A task holds several off-heap copies of a batch, and workers
    retain that memory for all later tasks.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each task's batches. It must yield lists of columns in schema order."""
    use_small_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def as_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterable[Sequence]) -> list[tuple]:
    return list(zip(*rows))


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices within both limits. A text larger than ``max_bytes`` gets its own slice."""
    _, offsets = pack_texts(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + (max_rows or len(texts)))
        yield slice(start, stop)
        start = stop


def normalize_texts(
    texts: Sequence[str | None], is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words of all texts as code points, along with each text's offsets.

    A word is a run of characters that satisfy ``is_word_char``. Each text starts with a space and
    each word is followed by one, so a null text or one without words becomes a single space.
    """
    padded = [f" {text or ''} " for text in texts]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    translation_table = np.full(len(counts), SPACE, np.uint32)
    for code_point in np.flatnonzero(counts):
        if is_word_char(chr(code_point)):
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    normalized = translation_table[code_points]
    keep_mask = normalized != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return normalized[keep_indices], np.searchsorted(keep_indices, offsets)


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
