"""Aggregations and joins that keep partitions balanced under key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.operators import joins
from emberwatch.session import shuffle_partitions

# Row limits for the Bloom filter and hot-key broadcasts.
SIEVE_WORDS = 2**20
MAX_HOT_KEYS = 10_000

ROWS_PER_SALT = 1_000


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to materialized ``rows``, keeping only groups that satisfy ``having``.

    A window would send a whole group to one task. Instead, this aggregates partially before the
    shuffle and distributes each group's rows over 64 salts by the ``spread_by`` columns. The
    aggregates are replicated only to the salts in use, so a small group costs no more than its
    rows. Adaptive execution can split a salt further, since the last step is a plain join.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.lit(joins.WORD_BITS))
    )
    groups_df = salted_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.bit_or(joins.single_bit_mask(F.col("_salt"))).alias("_salts"),
    )
    if having is not None:
        groups_df = groups_df.filter(having)
    salts = F.sequence(F.lit(0), F.lit(joins.WORD_BITS - 1))
    used_salts = F.filter(salts, lambda salt: F.getbit("_salts", salt) == 1)
    replicated_df = groups_df.select(
        *keys, *aggregates, F.explode(used_salts).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join materialized ``rows`` to ``lookup_df``, salting hot keys to reduce skew.

    The most frequent keys are counted first. Their rows are salted by the ``spread_by`` columns,
    and the matching lookup rows are replicated to every salt. Other keys are joined as they are.
    """
    max_salts = F.lit(4 * shuffle_partitions(rows.sparkSession))
    frequent_keys_df = rows.groupBy(key).count().filter(F.col("count") > ROWS_PER_SALT)
    hot_keys_df = F.broadcast(
        frequent_keys_df.orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), max_salts).alias("_salts"),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``keys_df`` and the rest.

    Uses a Bloom filter of at most ``SIEVE_WORDS`` words. It has no false negatives, but false
    positives become noticeable with tens of millions of keys.
    """
    return joins.sieve(rows, keys_df, keys, SIEVE_WORDS)
