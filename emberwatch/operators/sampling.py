"""Exact-size random samples and splits that are deterministic for the given rows and seed.

Spark's ``sample`` and ``randomSplit`` return approximate sizes and depend on how the data is
partitioned. Here, rows are ordered by a seeded hash of their own values instead.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.operators.frames import create_small_dataframe

MAX_CLASSES = 64
MAX_BOUNDARY_ROWS = 50_000

_HASH_BITS = 64
_BITS_PER_PASS = 10
_STRETCH_BITS = 16

ClassSizes = Mapping[object, int]
Quotas = Mapping[object, Sequence[int]]


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer.

    Rows are logically ordered by hash, and ``n`` positions in that order are sampled. Row counts
    per hash prefix locate the bucket of each position, so only the rows in those buckets are
    shuffled. Duplicate rows have adjacent positions, and each can be sampled separately.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    bucketed = df.withColumn(
        "_stretch", F.shiftright(row_hash, _HASH_BITS - _STRETCH_BITS)
    )
    counts = bucketed.groupBy("_stretch").count().toArrow().sort_by("_stretch")
    buckets, sizes = (column.to_numpy() for column in counts.columns)
    ends, total = np.cumsum(sizes), int(sizes.sum())

    positions = np.array(
        random.Random(seed).sample(range(total), min(n, total)), np.int64
    )
    bucket_idx = np.searchsorted(ends, positions, "right")
    offsets = zip(
        buckets[bucket_idx].tolist(), (positions - (ends - sizes)[bucket_idx]).tolist()
    )
    targets = create_small_dataframe(
        df.sparkSession, offsets, "_stretch long, _place long"
    )

    candidates = bucketed.join(F.broadcast(targets), "_stretch")
    distinct = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("_copies")
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy(*targets.columns).orderBy(*df.columns)
    )
    ranked = distinct.withColumn("_through", running_count)
    return ranked.filter("_through - _copies <= _place AND _place < _through").select(
        df.columns
    )


def holdout_sizes(sizes: ClassSizes, fraction: float) -> dict:
    """Return the number of rows to hold out from each class.

    The total is ``fraction`` of all rows, rounded up. It is allocated proportionally using the
    largest remainder method, with ties going to the higher class label.
    """
    total_rows = sum(sizes.values())
    target = math.ceil(Fraction(str(fraction)) * total_rows)
    held_out = {label: target * size // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda c: (target * sizes[c] % total_rows, c), reverse=True
    )
    for label in by_remainder[: target - sum(held_out.values())]:
        held_out[label] += 1
    return held_out


def stratified_split(
    df: DataFrame, label: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """Add an ``is_test`` flag, with exact per-class test sizes given by ``holdout_sizes``."""
    return df.withColumn(
        "is_test", successive_holdouts(df, label, key, [fraction], seed) == 0
    )


def successive_holdouts(
    df: DataFrame, label: str, key: str, fractions: Sequence[float], seed: int
) -> Column:
    """Return each row's split index for a sequence of stratified holdouts.

    Split i takes ``fractions[i]`` of the rows not yet assigned, and a final split takes the rest.
    """

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        quotas = {c: [] for c in sizes}
        for fraction in fractions:
            remaining = {
                c: count
                for c, size in sizes.items()
                if (count := size - sum(quotas[c]))
            }
            held_out = holdout_sizes(remaining, fraction)
            for c in sizes:
                quotas[c].append(held_out.get(c, 0))
        return quotas

    return assign_stratified_splits(df, label, key, compute_quotas, seed)


def stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold``. Each class is split evenly, with extra rows in the lowest folds."""

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        return {
            c: [
                size // num_folds + (fold < size % num_folds)
                for fold in range(num_folds - 1)
            ]
            for c, size in sizes.items()
        }

    return df.withColumn(
        "fold", assign_stratified_splits(df, label, key, compute_quotas, seed) + 1
    )


@dataclass(frozen=True)
class _Boundary:
    """The location of a split's first row: its 0-based ``rank`` among the ``rows`` rows of its
    class whose hashes start with ``prefix``."""

    label: object
    rank: int
    prefix: int | None = None
    rows: int = 0

    def narrowed(self, counts: Mapping[int, int]) -> "_Boundary":
        rank = self.rank
        for prefix, count in sorted(counts.items()):
            if rank < count:
                return replace(self, rank=rank, prefix=prefix, rows=count)
            rank -= count
        raise RuntimeError("the rows changed while they were being split")


def assign_stratified_splits(
    df: DataFrame,
    label: str,
    key: str,
    quota_fn: Callable[[ClassSizes], Quotas],
    seed: int,
) -> Column:
    """Return each row's 0-based split index, with exact split sizes per class.

    ``quota_fn`` maps class sizes to the sizes of all splits but the last, which takes the rest.
    ``key`` must be unique, and both ``key`` and ``label`` must be non-null. The data is never
    sorted or shuffled: row counts per hash prefix narrow down the first row of each split, and
    rows are assigned by comparing their hashes with those boundaries. ``df`` is scanned twice,
    plus once for each 1000x increase beyond 50 million rows.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = df.select(label, key_hash, key).toDF("label", "ticket", "key")

    split_index = F.lit(0)
    for c, first_hash, first_key in _find_split_boundaries(hashed_df, quota_fn):
        at_or_after = (key_hash > first_hash) | (
            (key_hash == first_hash) & (F.col(key) >= first_key)
        )
        split_index += ((F.col(label) == c) & at_or_after).cast("int")
    return split_index


def _find_split_boundaries(
    hashed_df: DataFrame, quota_fn: Callable[[ClassSizes], Quotas]
) -> list[tuple]:
    """Return the (class, hash, key) of the first row of every split except split 0."""
    bits = _BITS_PER_PASS
    counts = _prefix_counts(hashed_df, bits, MAX_CLASSES)
    sizes = {c: sum(by_prefix.values()) for c, by_prefix in counts.items()}
    if len(sizes) > MAX_CLASSES or None in sizes:
        raise ValueError(
            f"a stratified split takes up to {MAX_CLASSES} classes, and no null class"
        )
    boundaries = [
        _Boundary(c, rank).narrowed(counts[c])
        for c, split_sizes in quota_fn(sizes).items()
        for rank in accumulate(split_sizes)
        if rank < sizes[c]
    ]
    if not boundaries:
        return []

    while max(boundary.rows for boundary in boundaries) > MAX_BOUNDARY_ROWS:
        if bits == _HASH_BITS:
            raise ValueError("the key of a split must be unique")
        extra_bits = min(_BITS_PER_PASS, _HASH_BITS - bits)
        counts = _prefix_counts(
            _filter_near_boundaries(hashed_df, boundaries, bits),
            bits + extra_bits,
            len(boundaries),
        )
        bits += extra_bits
        boundaries = [
            b.narrowed(
                {
                    p: n
                    for p, n in counts[b.label].items()
                    if p >> extra_bits == b.prefix
                }
            )
            for b in boundaries
        ]

    candidates = sorted(
        map(tuple, _filter_near_boundaries(hashed_df, boundaries, bits).collect())
    )
    shift = _HASH_BITS - bits
    return [
        [
            row
            for row in candidates
            if row[0] == b.label and row[1] >> shift == b.prefix
        ][b.rank]
        for b in boundaries
    ]


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("ticket", _HASH_BITS - bits)


def _filter_near_boundaries(
    hashed_df: DataFrame, boundaries: Sequence[_Boundary], bits: int
) -> DataFrame:
    filters = (
        (F.col("label") == b.label) & (_hash_prefix(bits) == b.prefix)
        for b in boundaries
    )
    return hashed_df.filter(reduce(or_, filters))


def _prefix_counts(hashed_df: DataFrame, bits: int, max_ranges: int) -> dict:
    """Count rows per class and hash prefix.

    Collects at most one more count than fits in ``max_ranges`` hash ranges, so that the caller
    can detect when the limit is exceeded.
    """
    counts_df = hashed_df.groupBy("label", _hash_prefix(bits)).count()
    counts: dict = {}
    for c, prefix, count in counts_df.limit(
        max_ranges * 2**_BITS_PER_PASS + 1
    ).collect():
        counts.setdefault(c, {})[prefix] = count
    return counts
