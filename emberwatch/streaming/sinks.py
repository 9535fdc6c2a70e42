"""Streaming table sinks with exactly-once semantics.

Batch n is committed as version n + 1 of the table. On restart, Spark replays the last batch; if its
version was already committed, the replay leaves the table unchanged.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.operators.joins import lookup_join
from emberwatch.operators.ordering import latest_per_key
from emberwatch.sources.files import Location
from emberwatch.sources.scratch import materialize
from emberwatch.sources.store import (
    APPENDED,
    UPSERTED,
    WHOLE,
    Layer,
    Workspace,
    plan_compaction,
    write_parquet,
)
from emberwatch.streaming.buckets import Buckets

_BATCH = "_batch"


class BatchTable:
    """Base class for sinks. The schema is optional when reading an existing table."""

    def __init__(self, out: Workspace, name: str, schema: StructType | None = None):
        self._result = out.result(name)
        self._schema = schema or self._result.current().schema()

    def read(self) -> DataFrame:
        return self._result.read(self._schema)

    def has_batch(self, batch_id: int) -> bool:
        latest_version = self._result.newest()
        return latest_version is not None and latest_version.number > batch_id

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _commit(self, write: Callable, batch_id: int, tag: str) -> None:
        if self.has_batch(batch_id):
            return
        previous_version = self._result.newest()
        new_version = self._result.commit(write, tag, batch_id + 1)
        if previous_version:
            # Readers may still be using the previous version, but not any older ones.
            self._result.discard_own_versions(new_version, previous_version)


class ReportTable(BatchTable):
    """A small table that is fully overwritten on every batch."""

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            # A streaming aggregation saves its state only if the replayed batch is consumed.
            rows.write.format("noop").mode("append").save()
        self._commit(partial(write_parquet, self._typed(rows)), batch_id, WHOLE)


class LayeredTable(BatchTable):
    """A large bucketed table where each batch adds a layer to the affected buckets only.

    Small existing layers are compacted into the new one, so write cost scales with batch volume.
    """

    def __init__(
        self, out: Workspace, name: str, schema: StructType | None, bucket_by: Column
    ):
        super().__init__(out, name, schema)
        self._buckets = Buckets(self._result, bucket_by)

    def _read(self, layers: Sequence[Layer]) -> DataFrame:
        return self._result.read_layers(layers, self._schema)

    def _read_buckets(self, buckets: Collection[int]) -> DataFrame:
        return self._read(
            [layer for layer in self._result.layers() if layer.bucket in buckets]
        )

    def _merge(self, layers: Sequence[Layer], rows: DataFrame) -> DataFrame:
        return self._read(layers).union(rows)

    def _add(self, rows: DataFrame, batch_id: int, tag: str) -> None:
        self._commit(partial(self._write_layers, self._typed(rows)), batch_id, tag)

    def _write_layers(self, rows: DataFrame, folder: Location) -> list[Layer]:
        layers_by_bucket = defaultdict(list)
        to_rewrite = []
        for layer in self._result.layers():
            layers_by_bucket[layer.bucket].append(layer)
        for bucket, new_row_count in self._buckets.sizes(rows).items():
            to_keep, to_compact, total = plan_compaction(
                layers_by_bucket[bucket], new_row_count
            )
            layers_by_bucket[bucket] = [
                *to_keep,
                Layer(Buckets.path(folder, bucket), total, bucket),
            ]
            to_rewrite += to_compact
        self._buckets.write(
            self._merge(to_rewrite, rows) if to_rewrite else rows, folder
        )
        return [layer for layers in layers_by_bucket.values() for layer in layers]


class AppendTable(LayeredTable):
    """An append-only table."""

    def __init__(self, out: Workspace, name: str, schema: StructType | None = None):
        super().__init__(out, name, schema, bucket_by=F.lit(0))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._add(rows, batch_id, APPENDED)


class UpsertTable(LayeredTable):
    """A table that supports upserts by key, bucketed by a hash of that key."""

    def __init__(
        self, out: Workspace, name: str, key: str, schema: StructType | None = None
    ):
        storage_schema = schema and StructType(list(schema)).add(_BATCH, "long")
        super().__init__(out, name, storage_schema, bucket_by=F.xxhash64(key))
        self._key = key

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial snapshot before the first batch, unless the table already exists.

        Only the initial snapshot may contain duplicate or null keys.
        """
        self.upsert(rows, -1)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, replacing all matching rows. Input keys must be unique and non-null."""
        self._add(rows.withColumn(_BATCH, F.lit(batch_id)), batch_id, UPSERTED)

    def read(self) -> DataFrame:
        return self._merge(self._result.layers(), None).drop(_BATCH)

    def last_written(self, keys: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the last row written per key in materialized ``keys``, filtering by ``where`` first."""
        candidates = self._read_buckets(self._buckets.sizes(keys))
        if where is not None:
            candidates = candidates.filter(where)
        matched = lookup_join(
            candidates, keys.select(self._key), [self._key], "left_semi"
        )
        return latest_per_key(matched, [self._key], [_BATCH]).drop(_BATCH)

    def _merge(self, layers: Sequence[Layer], rows: DataFrame | None) -> DataFrame:
        """Merge by key. Each bucket's oldest (and largest) layer is filtered, never aggregated."""
        base_layers = {layer.bucket: layer for layer in reversed(layers)}
        base = self._read(list(base_layers.values()))
        deltas = [layer for layer in layers if layer != base_layers[layer.bucket]]
        if rows is None and not deltas:
            return base
        changes = (
            self._read(deltas)
            if rows is None
            else self._read(deltas).union(materialize(rows))
        )
        unchanged = lookup_join(
            base, changes.select(self._key), [self._key], "left_anti"
        )
        latest_changes = latest_per_key(changes, [self._key], [_BATCH])
        return unchanged.unionByName(latest_changes).select(self._schema.names)


class SeenIds(LayeredTable):
    """A table of processed ids, used to deduplicate a stream however late the duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep per-row state on the executors indefinitely
    and shuffle all duplicates of a row to one task. This table instead stores each id as one bit
    of a 64-bit mask. Sequential ids pack densely, using well under a byte each. Ids are bucketed
    in large contiguous ranges, so a late duplicate only requires reading one extra bucket.
    """

    _STRETCH_BITS = 18

    def __init__(self, out: Workspace, name: str, id_column: str):
        schema = StructType.fromDDL("id_block bigint, id_mask bigint")
        super().__init__(
            out, name, schema, bucket_by=F.shiftright("id_block", self._STRETCH_BITS)
        )
        self._block = F.shiftright(id_column, 6).alias("id_block")
        bit_offset = F.col(id_column).bitwiseAND(63).cast("int")
        self._bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)

    @contextmanager
    def first_arrivals(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the batch's distinct rows with unseen ids. Rows sharing an id must be identical.

        The ids are committed only after the ``with`` block has written its outputs, so a batch
        that fails before then yields the same rows on replay.
        """
        new_rows = materialize(self._unseen(batch).distinct())
        yield new_rows
        masks = new_rows.select(self._block, self._bit.alias("id_mask"))
        self._add(self._combined(masks), batch_id, APPENDED)

    def _unseen(self, batch: DataFrame) -> DataFrame:
        if self._result.newest() is None:
            return batch
        blocks = materialize(batch.select(self._block).distinct())
        masks = self._read_buckets(self._buckets.sizes(blocks))
        seen = materialize(
            self._combined(lookup_join(masks, blocks, ["id_block"], "left_semi"))
        )
        joined = lookup_join(batch.select("*", self._block), seen, ["id_block"], "left")
        is_new = F.coalesce("id_mask", F.lit(0)).bitwiseAND(self._bit) == 0
        return joined.filter(is_new).select(batch.columns)

    def _merge(self, layers: Sequence[Layer], rows: DataFrame) -> DataFrame:
        return self._combined(super()._merge(layers, rows))

    @staticmethod
    def _combined(masks: DataFrame) -> DataFrame:
        return masks.groupBy("id_block").agg(F.bit_or("id_mask").alias("id_mask"))
