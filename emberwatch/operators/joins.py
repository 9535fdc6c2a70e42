"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from emberwatch.functions.numbers import sum_counts
from emberwatch.operators.sketches import heavy_hitters
from emberwatch.session import shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_SALTS = 4096
MIN_HOT_SHARE = 1e-4
WORD_BITS = 64

_SALT = "_salt"
_LEFT_SIDED = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast join if it is small, else a salted join.

    ``lookup_df`` should be materialized: it is read once for its size and again for the join.
    """
    if size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def size_in_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size: 8 bytes per value plus variable-length data."""
    row_size = F.lit(8 * (len(df.columns) + 2))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(sum_counts(row_size)).first()[0]


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to a lookup table with few rows per key, salting the hot keys.

    A heavy-hitters sketch finds keys that would fill at least half an average partition. Their
    rows are salted, and their lookup rows are replicated for each salt. Other keys are unaffected.
    """
    if how not in _LEFT_SIDED:
        raise ValueError(f"a salted join must be one of {_LEFT_SIDED}, not {how!r}")
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        heavy_hitters(rows, key_hash, max(MIN_HOT_SHARE, 0.5 / num_partitions))
        .select("item")
        .collect()
    )
    # Spark estimates sizes from compressed files and would broadcast millions of rows without a hint.
    if not hot_keys:
        return rows.join(lookup_df.hint("merge"), list(keys), how)

    num_salts = min(4 * num_partitions, MAX_SALTS)
    is_hot = key_hash.isin([row.item for row in hot_keys])
    # Hashing the partition ID spreads even exact duplicates and is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    salted = rows.withColumn(_SALT, F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup_df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def sieve(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``keys_df`` and non-matches, without shuffling them.

    Uses a Bloom filter, broadcast as at most ``max_words`` rows (a power of two) regardless of the
    size of ``keys_df``. There are no false negatives, even for null keys; the false positive rate
    rises as the filter fills.
    """
    key_hash = F.xxhash64(*keys)
    # With pmod, Spark would add a null filter to ``keys_df``, preventing reuse of earlier shuffles.
    word_idx = key_hash.bitwiseAND(max_words - 1).alias("_word")
    mask = single_bit_mask(F.shiftright(key_hash, 58)).bitwiseOR(
        single_bit_mask(F.shiftright(key_hash, 52))
    )
    bloom_filter = keys_df.groupBy(word_idx).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_idx).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``position``."""
    shift = position.bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), shift)
