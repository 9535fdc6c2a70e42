import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm import jobs, suffix_sorting
from emberwatch.llm.batches import pack_texts
from emberwatch.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    random_text,
    results,
    read_table_rows,
)
from tests.support import tuples

REPETITIVE_TEXTS = st.lists(st.text("ab\0", max_size=80).map(str.encode), max_size=5)


def sliding_windows(texts: list[bytes], length: int) -> dict[tuple, bytes]:
    return {
        (text_index, start): text[start : start + length]
        for text_index, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    }


def brute_force(texts: list[bytes], length: int) -> list[tuple]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    windows = sliding_windows(texts, length)
    counts = Counter(windows.values())
    duplicate_masks = [np.zeros(len(text), bool) for text in texts]
    for (text_index, start), window in windows.items():
        if counts[window] > 1:
            duplicate_masks[text_index][start : start + length] = True
    range_bounds = [
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        for mask in duplicate_masks
    ]
    return [
        (
            tuple(zip(bounds[::2], bounds[1::2])),
            np.frombuffer(text, np.uint8)[~mask].tobytes(),
        )
        for text, mask, bounds in zip(texts, duplicate_masks, range_bounds)
    ]


def assert_matches_brute_force(
    spark, input_rows: list[tuple], length: int, **options
) -> None:
    reference = brute_force([(text or "").encode() for _, text in input_rows], length)
    expected = [
        (doc_id, removed, None if text is None else kept_bytes)
        for (doc_id, text), (removed, kept_bytes) in zip(input_rows, reference)
    ]
    deduped_df = remove_repeated_substrings(
        make_documents(spark, input_rows), length, **options
    )
    assert results(deduped_df, "doc_id", "removed", "kept_bytes") == Counter(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(1, 70))
def test_find_repeated_windows_matches_brute_force(texts, length):
    texts = [*texts, b"".join(texts)[3:]]
    data, offsets = pack_texts(pa.array(texts, pa.binary()))
    windows = sliding_windows(texts, length)
    counts = Counter(windows.values())
    expected = [
        offsets[i] + start
        for (i, start), window in windows.items()
        if counts[window] > 1
    ]
    assert (
        suffix_sorting.find_repeated_windows(data, offsets, length).tolist() == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(1, 6), st.integers(0, 12))
def test_minimizer_runs_cover_each_window_once_and_colocate_duplicates(
    texts, ngram_size, extra_length
):
    length = ngram_size + extra_length
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sorting, "_BLOCK_WINDOWS", 50)
        runs = suffix_sorting.minimizer_runs(
            *pack_texts(pa.array(texts, pa.binary())), length, ngram_size
        )
    assignments = [
        ((text_index, start), bucket)
        for text_index, run_start, run_end, bucket in zip(*runs)
        for start in range(run_start, run_end - length + 1)
    ]
    windows = sliding_windows(texts, length)
    assert [position for position, _ in assignments] == list(windows)
    counts = Counter(windows.values())
    bucket_sizes = Counter(runs[3])
    bucket_by_window = {}
    for position, bucket in assignments:
        assert bucket_by_window.setdefault(windows[position], bucket) == bucket
        assert counts[windows[position]] == 1 or bucket_sizes[bucket] > 1


def test_boundaries_overlaps_and_edge_cases(spark):
    rng = random.Random(5)
    exact, short, split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600)
    )
    texts = [f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]"]
    texts += [split[:300], split[300:], split, "y" * 400, "z" * 401, "tick-" * 9000]
    texts += [f"é{exact[::-1]}é", f"©{exact[::-1]}è"]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


def test_skewed_passage_is_rebucketed(spark):
    rng = random.Random(6)
    passage = random_text(rng, 12)
    texts = [
        random_text(rng, 9) + (passage if i % 3 == 0 else "") + random_text(rng, 9)
        for i in range(300)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[1:2] * 100)), 48, max_bucket_pieces=16
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    texts = [(d["text"] or "").encode() for d in docs]
    assert sorted(tuples(jobs.cut_repeated_substrings(spark, small_data))) == sorted(
        (
            d["doc_id"],
            len(text),
            len(text) - len(kept_bytes),
            len(removed),
            hashlib.sha256(kept_bytes).hexdigest(),
            None if d["text"] is None else kept_bytes.decode(errors="replace"),
        )
        for d, text, (removed, kept_bytes) in zip(docs, texts, brute_force(texts, 400))
    )


def test_report_contains_deduplicated_text(spark, tmp_path):
    # Synthetic text. "é" and "è" share their first UTF-8 byte, so the removed range ends mid-character.
    rng = random.Random(7)
    passage, shared_prefix, unique_text = (random_text(rng, 80) for _ in range(3))
    cases = [
        (f"<{passage}>", b"<>", "<>"),
        (f"[{passage}]", b"[]", "[]"),
        (f"{shared_prefix}é", b"\xa9", "\N{REPLACEMENT CHARACTER}"),
        (f"{shared_prefix}è", b"\xa8", "\N{REPLACEMENT CHARACTER}"),
        (passage, b"", ""),
        (unique_text, unique_text.encode(), unique_text),
        (None, b"", None),
    ]
    docs = [
        {"doc_id": doc_id, "text": text} for doc_id, (text, _, _) in enumerate(cases)
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    report_df = jobs.cut_repeated_substrings(spark, str(tmp_path))
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "kept_text",
    ]
    assert sorted(tuples(report_df.select("doc_id", "kept_sha256", "kept_text"))) == [
        (doc_id, hashlib.sha256(kept_bytes).hexdigest(), kept_text)
        for doc_id, (_, kept_bytes, kept_text) in enumerate(cases)
    ]
