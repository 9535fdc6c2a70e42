"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs.

1. Documents with equal shingle sets collapse into one *node*, which gets one bucket per band.
2. Each bucket forms a star graph, with an edge from every member to its centre. That is one
   candidate pair per member, regardless of bucket size. Candidates are verified on the full sets.
3. Two members can be similar to each other but not to the centre. Where the stars leave a bucket's
   members disconnected, ``set_links`` finds the edges among them exactly, so no recall is lost.
4. The edges are merged into connected components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from emberwatch.llm import minhash
from emberwatch.llm.batches import Batches, map_batches, iter_chunk_slices
from emberwatch.llm.components import connected_components
from emberwatch.llm.corpus import KEYS, KEYS_SCHEMA, Corpus
from emberwatch.llm.grouping import (
    split_by_bloom_filter,
    salted_join,
    with_group_aggregates,
)
from emberwatch.llm.set_links import meets_similarity_threshold, find_cross_hub_edges
from emberwatch.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5

_CHUNK_BYTES, _CHUNK_TEXTS = 2**22, 2048


def near_duplicate_components(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (minimum reachable id) and ``kept``.

    Documents are connected if the Jaccard similarity of their full shingle sets is at least
    ``similarity``. There are no false positives. A pair exactly at the threshold fails to share a
    bucket with probability below 1 in 10,000, and more similar pairs far less often.

    Null, empty or whitespace-only texts have no shingles and match nothing. A null id is the
    minimum only if its component has no other id. A row is kept if its id equals ``component_id``,
    so duplicate rows and rows tied on that id are all kept. Other columns are ignored, and empty
    input returns no rows.
    """
    components_df = _find_components(
        Corpus(docs, id_column, text_column), similarity, shingle_words
    )
    return components_df.select(
        F.col("doc").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` keeps, with their columns unchanged."""
    corpus = Corpus(docs, id_column, text_column)
    duplicates_df = _find_components(corpus, similarity, shingle_words).filter(
        "NOT kept"
    )
    flagged_df = corpus.attach(
        materialize(duplicates_df.select(*KEYS, "kept").distinct())
    )
    return corpus.restore(flagged_df.filter("kept IS NULL"))


def _find_components(corpus: Corpus, similarity: float, words: int) -> DataFrame:
    if not 0 < similarity <= 1 or words < 1:
        raise ValueError(
            "the similarity must be in (0, 1], and a shingle must hold a word"
        )
    texts_df = corpus.rows.select(
        *KEYS, F.col("doc").cast("long"), F.col("text").cast("binary")
    )
    sketches_df = _build_sketches(texts_df, words, minhash.band_width(similarity))
    stars_df = _build_bucket_stars(sketches_df.filter("row = node AND n_shingles > 0"))
    shingles_df = _build_shingle_sets(
        texts_df, sketches_df.filter("row = node").join(stars_df, "node", "semi"), words
    )
    exact_edges_df = sketches_df.filter("row != node AND n_shingles > 0").selectExpr(
        "row AS a", "node AS b"
    )
    similarity_edges_df = _find_similarity_edges(
        stars_df, shingles_df, Fraction(similarity).limit_denominator(10**6)
    )

    roots_df = connected_components(
        exact_edges_df.union(similarity_edges_df)
    ).withColumnRenamed("node", "row")
    with_roots_df = materialize(
        sketches_df.drop("buckets", "node").join(roots_df, "row", "left")
    )
    connected_df = with_group_aggregates(
        with_roots_df.filter("root IS NOT NULL"),
        ["root"],
        {"component_id": F.min("doc")},
        ["row"],
    )
    singletons_df = with_roots_df.filter("root IS NULL").withColumn(
        "component_id", F.col("doc")
    )
    return connected_df.unionByName(singletons_df).withColumn(
        "kept", F.expr("doc <=> component_id")
    )


def _build_sketches(texts_df: DataFrame, words: int, band_width: int) -> DataFrame:
    """Assign each document a unique ``row``, its LSH ``buckets`` and its shingle set's ``node``."""
    sketch_fn = partial(_sketch_batches, words=words, band_width=band_width)
    schema = (
        f"{KEYS_SCHEMA}, doc long, n_shingles long, digest binary, buckets array<long>"
    )
    sketches_df = materialize(
        map_batches(texts_df, sketch_fn, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    with_nodes_df = with_group_aggregates(
        sketches_df, ["digest"], {"node": F.min("row")}, spread_by=["row"]
    )
    return materialize(with_nodes_df.drop("digest"))


def _build_bucket_stars(nodes_df: DataFrame) -> DataFrame:
    """Return the members of every multi-member bucket, each with the bucket's ``centre``.

    The centre is the member with the most bucket collisions across all bands. In a cluster of
    edited copies, that is the text closest to the original, which most of the copies match.
    """
    members_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    collisions_df = with_group_aggregates(
        members_df,
        ["bucket"],
        {"size": F.count("*")},
        spread_by=["node"],
        having=F.col("size") > 1,
    )
    tie_break = F.xxhash64("node") / 2.0**64
    ranked_df = materialize(
        collisions_df.withColumn(
            "rank", F.sum("size").over(Window.partitionBy("node")) + tie_break
        )
    )
    centre_aggregates = {
        "centre": F.max_by("node", "rank"),
        "centre_rank": F.max("rank"),
    }
    return materialize(
        with_group_aggregates(
            ranked_df, ["bucket"], centre_aggregates, spread_by=["node"]
        )
    )


def _build_shingle_sets(
    texts_df: DataFrame, nodes_df: DataFrame, words: int
) -> DataFrame:
    """Materialize full shingle sets for the given nodes only, as sets are larger than the texts."""
    keys_df = materialize(nodes_df.select(*KEYS, "node"))
    prefiltered_df, _ = split_by_bloom_filter(texts_df.drop("doc"), keys_df, KEYS)
    matched_df = (
        prefiltered_df.distinct().join(keys_df, list(KEYS)).select("node", "text")
    )
    shingle_fn = partial(_shingle_batches, words=words)
    return materialize(
        map_batches(matched_df, shingle_fn, "node long, shingles array<long>")
    )


def _find_similarity_edges(
    stars_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find enough verified edges ``(a, b)`` to connect every similar pair that shares a bucket."""
    leaves_df = stars_df.filter("node != centre")
    candidates_df = leaves_df.selectExpr(
        "node AS a", "centre AS b", "centre_rank"
    ).distinct()
    star_edges_df = _verify_candidates(candidates_df, shingles_df, threshold)

    # Nodes with the same hub (their highest-ranked matching centre) are already connected.
    hubs_df = star_edges_df.groupBy(F.col("a").alias("node")).agg(
        F.max_by("b", "centre_rank").alias("hub"),
        F.max("centre_rank").alias("hub_rank"),
    )
    hub_defaults = {
        "hub": F.coalesce("hub", "node"),
        "hub_rank": F.coalesce("hub_rank", "rank"),
    }
    with_hubs_df = (
        leaves_df.filter("size > 2")
        .join(hubs_df, "node", "left")
        .withColumns(hub_defaults)
    )
    multi_hub_df = with_group_aggregates(
        materialize(with_hubs_df.select("bucket", "node", "hub", "hub_rank")),
        ["bucket"],
        {"is_mixed": F.min("hub") < F.max("hub")},
        spread_by=["node"],
        having=F.col("is_mixed"),
    )
    unresolved_df = materialize(
        multi_hub_df.select("node", "hub", "hub_rank")
        .distinct()
        .join(shingles_df, "node")
    )
    return star_edges_df.select("a", "b").union(
        find_cross_hub_edges(unresolved_df, threshold)
    )


def _verify_candidates(
    candidates_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs ``(a, b)`` whose full shingle sets meet the similarity threshold."""
    pairs_df = materialize(candidates_df)
    for side, other_side in ("ab", "ba"):
        lookup_df = shingles_df.select(
            F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
        )
        pairs_df = salted_join(pairs_df, lookup_df, side, spread_by=[other_side])
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    is_similar = meets_similarity_threshold(
        overlap, F.size("set_a") + F.size("set_b"), threshold
    )
    return materialize(pairs_df.filter(is_similar).select(candidates_df.columns))


def _sketch_batches(batches: Batches, words: int, band_width: int) -> Iterator[list]:
    probes = minhash.probe_orders()
    for chunk, shingle_sets in _iter_shingled_chunks(batches, words):
        buckets = minhash.band_buckets(
            minhash.signatures(shingle_sets, probes), band_width
        )
        sizes = list(map(len, shingle_sets))
        digests = list(map(xxh3_128_digest, shingle_sets))
        yield [*(chunk[name] for name in (*KEYS, "doc")), sizes, digests, list(buckets)]


def _shingle_batches(batches: Batches, words: int) -> Iterator[list]:
    for chunk, shingle_sets in _iter_shingled_chunks(batches, words):
        yield [chunk["node"], [hashes.view(np.int64) for hashes in shingle_sets]]


def _iter_shingled_chunks(
    batches: Batches, words: int
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES, _CHUNK_TEXTS):
            chunk = batch[chunk_slice]
            yield chunk, [
                minhash.shingle_set(text, words) for text in chunk["text"].to_pylist()
            ]
