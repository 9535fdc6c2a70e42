"""Exact Jaccard similarity edges between groups of sets, without enumerating all pairs.

Sets already known to be connected share a *hub*, so only cross-hub edges are needed. A prefix
filter groups the candidate sets into *neighbourhoods*. Most are tiny, but in a large cluster of
unevenly edited near-duplicates almost every pair is a candidate. Each neighbourhood is therefore
split into blocks of bounded size. A task compares one pair of blocks (a *tile*) using bitsets and
emits only edges that merge components, so it outputs fewer edges than it has input sets.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.llm.grouping import with_group_aggregates
from emberwatch.sources.scratch import materialize

BLOCK_SHINGLES = 2**19

# Fixed weight added to each set's shingle count, so the number of sets per block is bounded too.
_SET_OVERHEAD = 128
_FINEST_SPLIT = 32
_EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

Longs = TypeVar("Longs", Column, np.ndarray)


def meets_similarity_threshold(
    overlap: Longs, size_sum: Longs, threshold: Fraction
) -> Longs:
    """Check whether Jaccard similarity meets the threshold, using 64-bit integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_cross_hub_edges(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges ``(a, b)`` that, together with the hubs, connect every pair of similar nodes.

    ``nodes`` is a materialized table of ``node``, ``shingles``, ``hub`` and ``hub_rank``. The rank
    should be highest for the hubs with the most nodes.
    """
    members = _assign_blocks(
        _build_neighbourhoods(_build_prefix_index(nodes, threshold), threshold)
    )
    num_paired_blocks = F.when(F.col("is_stray"), F.col("blocks")).otherwise(
        F.col("stray_blocks")
    )
    tiles = (
        members.join(nodes, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
        )
        .select("main_hub", "first", "second", "block", "node", "hub", "shingles")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, threshold)

    by_tile = tiles.groupBy("main_hub", "first", "second")
    return materialize(by_tile.applyInArrow(find_tile_edges, "a long, b long"))


def _build_prefix_index(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles, at least one of which any similar set must share.

    Shingles are ordered rarest first. The overlap of two sets starts at their first shared shingle,
    so it cannot exceed the number of shingles remaining (``left``) in either set. A set that only
    quotes a common passage has too few remaining at every shingle and is filtered out.
    """
    set_size = F.size("shingles").cast("long").alias("n")
    entries = nodes.select(
        "node", "hub", "hub_rank", set_size, F.explode("shingles").alias("shingle")
    )
    shared_shingles = with_group_aggregates(
        entries,
        ["shingle"],
        {"sets": F.count("*")},
        spread_by=["node"],
        having=F.col("sets") > 1,
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    return materialize(
        shared_shingles.withColumn(
            "left", F.row_number().over(frequency_window).cast("long")
        )
        .filter(
            meets_similarity_threshold(
                F.col("left"), F.col("n") + F.col("left"), threshold
            )
        )
        .drop("sets")
    )


def _build_neighbourhoods(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Group nodes that share a shingle by its ``main_hub``; ``is_stray`` flags those of other hubs.

    A cluster's shingles tend to have the same main hub, so its nodes usually appear only once.
    """
    aggregates = {
        "main_hub": F.max_by("hub", "hub_rank"),
        "least_n": F.min("n"),
        "is_mixed": F.min("hub") < F.max("hub"),
    }
    cross_hub = with_group_aggregates(
        prefixes, ["shingle"], aggregates, ["node"], having=F.col("is_mixed")
    )
    candidates = cross_hub.filter(
        meets_similarity_threshold(
            F.col("left"), F.col("n") + F.col("least_n"), threshold
        )
    )
    members = candidates.selectExpr(
        "main_hub", "node", "n", "hub != main_hub AS is_stray"
    )
    return materialize(members.distinct())


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block``, numbering blocks of external (``is_stray``) nodes first.

    Main-hub blocks need not be compared with each other. When there are few external nodes, the
    main-hub blocks shrink to match. This spreads a large cluster over more tasks, while the
    replicated external nodes still take no more space than the cluster itself.
    """
    is_external = F.col("is_stray")
    weight = F.col("n") + _SET_OVERHEAD
    external_weight, main_weight = (
        F.sum(weight * mask.cast("int")) for mask in (is_external, ~is_external)
    )
    external_blocks = F.ceil(external_weight / BLOCK_SHINGLES)
    min_weight = F.lit(BLOCK_SHINGLES / _FINEST_SPLIT)
    max_weight = F.lit(BLOCK_SHINGLES)
    main_blocks = F.ceil(
        main_weight / F.least(F.greatest(external_weight, min_weight), max_weight)
    )
    aggregates = {
        "stray_blocks": external_blocks,
        "blocks": external_blocks + main_blocks,
    }

    external_blocks_col = F.col("stray_blocks")
    node_hash = F.xxhash64("node")
    with_counts = with_group_aggregates(
        members, ["main_hub"], aggregates, ["node"], having=external_blocks_col > 0
    )
    main_block_id = external_blocks_col + F.pmod(
        node_hash, F.col("blocks") - external_blocks_col
    )
    return with_counts.withColumn(
        "block",
        F.when(is_external, F.pmod(node_hash, external_blocks_col)).otherwise(
            main_block_id
        ),
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find edges between a tile's two blocks, skipping pairs that are already connected."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bitsets = _build_bitsets(sets)
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    labels = tile["hub"].to_numpy().copy()
    second_rows = np.flatnonzero(blocks == tile["second"].to_numpy())
    edges = []
    for row in np.flatnonzero(blocks == tile["first"].to_numpy()):
        candidates = second_rows[labels[second_rows] != labels[row]]
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            meets_similarity_threshold(
                overlaps, sizes[candidates] + sizes[row], threshold
            )
        ]
        if len(matches):
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [
                {"a": nodes[row], "b": node} for node in nodes[matches[first_indices]]
            ]
            labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.Table.from_pylist(edges, _EDGES_SCHEMA)


def _build_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per shingle found in multiple sets."""
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths())
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    word_indices, bit_offsets = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_mask]], 64
    )
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (rows[shared_mask], word_indices),
        np.uint64(1) << bit_offsets.astype(np.uint64),
    )
    return bitsets
