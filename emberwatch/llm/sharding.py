"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers.

Uses only built-in Spark functions. A row's shard and slot are derived from its row number, the row
count and the seed. The mapping is invertible, so a trainer can locate any row without an index.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import Corpus
from emberwatch.operators.ordering import with_row_number

ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection of ``0 .. size - 1``.

    The network's domain is ``size`` rounded up to a perfect square, with each value split into two
    digits. Out-of-range results are permuted again until they fall in range (cycle walking). At
    most ``2 * sqrt(size)`` values are out of range, which bounds the length of any walk.
    """

    size: int
    seed: int
    rounds: int = 6

    def forward(self, index: Column) -> Column:
        return self._walk(index, inverse=False)

    def backward(self, position: Column) -> Column:
        return self._walk(position, inverse=True)

    @property
    def _base(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, value: Column, inverse: bool) -> Column:
        steps = F.sequence(F.lit(0), F.lit(self._base**2 - self.size))

        def advance(acc: Column, _: Column) -> Column:
            return F.when(acc < self.size, acc).otherwise(self._network(acc, inverse))

        initial = self._network(value.cast("long"), inverse)
        return F.when(initial < self.size, initial).otherwise(
            F.aggregate(steps, initial, advance)
        )

    def _network(self, value: Column, inverse: bool) -> Column:
        base = F.lit(self._base).cast("long")

        def hash_digit(digit: Column, round_no: Column) -> Column:
            return F.pmod(
                F.xxhash64(F.lit(self.seed).cast("long"), round_no, digit), base
            )

        def apply_round(digits: Column, round_no: Column) -> Column:
            high, low = digits[0], digits[1]
            if inverse:
                return F.array(F.pmod(low - hash_digit(high, round_no), base), high)
            return F.array(low, F.pmod(high + hash_digit(low, round_no), base))

        rounds = F.sequence(F.lit(1), F.lit(self.rounds))
        return F.aggregate(
            F.reverse(rounds) if inverse else rounds,
            F.array(_integer_divide(value, base), value % base),
            apply_round,
            lambda digits: digits[0] * base + digits[1],
        )


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are contiguous. Rows are numbered by id, nulls
    first, then by text hash, so the result is independent of input partitioning. Every row gets its
    own slot, even if its text is null, empty, long or duplicated; rows with the same id and text
    are ordered arbitrarily among themselves. An empty input returns no rows.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    corpus = Corpus(docs, id_column, text_column)
    # The last sort key lets range partitioning split even a very large group of identical rows.
    rows = corpus.rows.withColumn("origin", F.spark_partition_id())
    numbered = with_row_number(rows, ["doc", "text_key", "origin"])
    index = F.col("row_no") - 1
    position = F.col("position")
    permuted = numbered.withColumn(
        "position", FeistelPermutation(docs.count(), seed).forward(index)
    )
    shard = (position % shards).cast("int")
    slot = _integer_divide(position, F.lit(shards))
    return corpus.restore(permuted, {"row_number": index, "shard": shard, "slot": slot})


def row_number_at(
    shard: Column, slot: Column, rows: int, shards: int, seed: int = 0
) -> Column:
    """Return the row number that ``assign_shards`` maps to a shard and slot, for ``rows`` rows."""
    return FeistelPermutation(rows, seed).backward(slot * shards + shard)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write rows to a new directory, partitioned as ``shard=<n>/block=<m>`` and sorted by slot.

    Blocks are written in parallel, so a shard is not bottlenecked on a single task.
    """
    blocks = sharded_df.withColumn(
        "block", _integer_divide(F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
