import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from emberwatch.llm import grouping, jobs, minhash, set_links
from emberwatch.llm.components import connected_components
from emberwatch.llm.near_dedup import near_duplicate_components
from emberwatch.operators.frames import create_small_dataframe
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    random_text,
    random_words,
)
from tests.support import assert_matches_statement, group_by, tuples


def shingles(text: str | None) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(pairs: list[tuple], threshold_pct: int) -> Counter:
    sets = [shingles(text) for _, text in pairs]
    labels = list(range(len(pairs)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for members in group_by(range(len(pairs)), labels.__getitem__).values():
        min_id = min(
            (pairs[i][0] for i in members if pairs[i][0] is not None), default=None
        )
        expected.update(
            (pairs[i][0], len(sets[i]), min_id, pairs[i][0] == min_id) for i in members
        )
    return expected


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(original)), num_edits))
    return [
        random_text(rng, 1) if i in positions else word
        for i, word in enumerate(original)
    ]


@pytest.mark.parametrize("size", [6, 40, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    probes = minhash.probe_orders()
    estimates = []
    for _ in range(60):
        hashes = rng.integers(0, 2**64, size, dtype=np.uint64)
        a, b = minhash.signatures(
            [np.sort(hashes), np.sort(hashes[: size // 2])], probes
        )
        assert set(a) <= set(hashes)
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)


def test_uses_widest_band_within_false_negative_rate():
    assert [minhash.band_width(similarity) for similarity in (0.8, 0.85, 1)] == [
        6,
        8,
        256,
    ]


def test_connected_components_handles_chain_star_and_self_loop(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 20)
    edges = [(i, i + 1) for i in range(30)] + [(i, 100) for i in range(101, 300)]
    edges += [(1, 0), (1, 0), (500, 500)]
    roots = tuples(
        connected_components(create_small_dataframe(spark, edges, "a long, b long"))
    )
    actual = [
        sorted(node for node, _ in group)
        for group in group_by(roots, lambda r: r[1]).values()
    ]
    assert sorted(actual) == [list(range(31)), list(range(100, 300)), [500]]


def test_handles_thresholds_transitive_matches_large_clusters_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 20)
    rng = random.Random(7)
    at_cutoff, below_cutoff, chain, original = (
        random_words(rng, size) for size in (104, 104, 200, 150)
    )
    texts = [
        at_cutoff,
        at_cutoff[:89],
        below_cutoff,
        below_cutoff[:88],
        *(chain[i : i + 100] for i in range(0, 42, 7)),
    ]
    texts += [replace_random_words(rng, original, rng.randrange(6)) for _ in range(120)]
    texts += [original[:90] + random_words(rng, 30) for _ in range(30)]
    pairs = [*enumerate(map(" ".join, texts)), *make_edge_case_rows()]
    pairs += [
        (901, "One\ttwo  É"),
        (902, "one two É\n"),
        (903, "one two é"),
        (904, "one two"),
    ]
    actual = near_duplicate_components(make_documents(spark, pairs), similarity=0.85)
    assert Counter(tuples(actual)) == brute_force(pairs, 85)


def test_finds_edges_missed_by_star_candidates(spark, monkeypatch):
    # With all documents in one LSH bucket, only edges to a single hub become candidates.
    monkeypatch.setattr(
        minhash,
        "band_buckets",
        lambda signatures, _: np.zeros((len(signatures), 1), int),
    )
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 500)
    rng = random.Random(8)
    originals = [random_words(rng, rng.randrange(20, 200)) for _ in range(12)]
    texts = [
        replace_random_words(rng, text, rng.randrange(4))
        for text in originals
        for _ in range(8)
    ]
    pairs = list(enumerate(map(" ".join, texts)))
    actual = near_duplicate_components(make_documents(spark, pairs))
    assert Counter(tuples(actual)) == brute_force(pairs, 80)


def make_near_duplicates(count: int) -> list[tuple]:
    """Build truncated, edited copies of one text, with many pairs near the similarity threshold."""
    rng = random.Random(9)
    original = random_words(rng, 200)
    truncated = (original[: rng.randrange(170, 201)] for _ in range(count))
    return list(
        enumerate(
            " ".join(replace_random_words(rng, text, rng.randrange(5)))
            for text in truncated
        )
    )


def test_splitting_large_cluster_into_blocks_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 8000)
    pairs = make_near_duplicates(400)
    actual = near_duplicate_components(make_documents(spark, pairs), similarity=0.85)
    assert Counter(tuples(actual)) == brute_force(pairs, 85)


def test_large_cluster_yields_spanning_forest_instead_of_all_edges(spark):
    pairs = make_near_duplicates(300)
    sets = [
        minhash.shingle_set(text.encode(), 5).view(np.int64).tolist()
        for _, text in pairs
    ]
    nodes = [(node, hashes, node, 0.0 - node) for node, hashes in enumerate(sets)]
    nodes_df = create_small_dataframe(
        spark, nodes, "node long, shingles array<long>, hub long, hub_rank double"
    )
    edges = tuples(set_links.find_cross_hub_edges(nodes_df, Fraction(85, 100)))
    similar_pairs = {
        frozenset((i, j))
        for (i, a), (j, b) in combinations(enumerate(map(set, sets)), 2)
        if 100 * len(a & b) >= 85 * len(a | b)
    }
    assert set(map(frozenset, edges)) <= similar_pairs
    assert len(edges) < 3 * len(pairs) < len(similar_pairs) / 4


def test_empty_table(spark):
    assert near_duplicate_components(make_documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_data):
    job = jobs.find_near_copies
    assert_matches_statement(job, job(spark, sample_data), sample_data)
