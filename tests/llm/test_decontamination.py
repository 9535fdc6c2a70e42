import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm import jobs
from emberwatch.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    substring_edit_distance,
    mark_contaminated,
)
from emberwatch.operators.frames import create_small_dataframe
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    random_text,
    results,
    read_table_rows,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for char in text:
        prev, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(prev[i] + (pattern_char != char), prev[i + 1] + 1, column[i] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randrange(2) :]
    return text


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 3, 10, 30])
def test_piece_index_finds_all_matches_within_max_edit_distance(percent):
    rng = random.Random(percent)
    items = ["aaaaaaaaaaaa", *(random_text(rng, size) for size in (1, 2, 5, 9, 12, 20))]
    texts = [
        random_text(rng, rng.randrange(2))
        + mutate_text(rng, item, rng.randrange(2 + len(item) * percent // 50))
        + random_text(rng, rng.randrange(2))
        for item in items * 14
    ]
    expected = {
        (text_index, item_index, distance)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := reference_edit_distance(item, normalize_text(text)))
        <= len(item) * percent // 100
    }
    assert set(PieceIndex(items, percent / 100).search(texts)) == expected


def test_handles_edge_case_documents_and_items_across_multiple_passes(spark):
    rng = random.Random(9)
    first = random_text(rng, 20)
    second = random_text(rng, 30)
    texts = [
        first.upper().replace(" ", ",\n"),
        first[:70],
        first[70:],
        f"{second[1:]} {first}",
    ]
    pairs = [*enumerate(texts), *make_edge_case_rows()]
    long_suffix = pairs[8][1][-200:]
    duplicate_prefix = pairs[9][1][:200]
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, long_suffix),
    ]
    benchmark = create_small_dataframe(
        spark, [*items, (None, duplicate_prefix)], ITEMS_SCHEMA
    )

    docs = make_documents(spark, pairs)
    marked = mark_contaminated(docs, benchmark, item_bytes_per_pass=400)
    assert marked.count() == len(pairs)
    assert results(marked.filter("contaminated"), "doc_id", "matches") == {
        (0, ((1, 0),)): 1,
        (3, ((1, 0), (2, 1))): 1,
        (-5, ((6, 0),)): 1,
        (-6, ((None, 0),)): 2,
    }
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(pairs) - 5


def test_empty_tables(spark):
    marked = mark_contaminated(
        make_documents(spark, [(1, "text")]),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert results(marked, "contaminated", "matches") == {(False, ()): 1}
    items = create_small_dataframe(spark, [(1, "text")], ITEMS_SCHEMA)
    assert mark_contaminated(make_documents(spark, []), items).collect() == []


def test_report_includes_all_exact_matches(spark, sample_data):
    items = {
        item["item_id"]: normalize_text(item["text"])
        for item in read_table_rows(sample_data, "benchmark")
    }
    texts = {
        d["doc_id"]: normalize_text(d["text"])
        for d in read_table_rows(sample_data, "documents")
    }
    report = rows(jobs.find_benchmark_leaks(spark, sample_data))
    matches = {(r["doc_id"], item_id) for r in report for item_id in r["item_ids"]}
    exact = {
        (doc_id, i)
        for doc_id, text in texts.items()
        for i, item in items.items()
        if item in text
    }
    assert len(report) == len(texts) and exact and exact <= matches
    for doc_id, item_id in matches - exact:
        assert (
            reference_edit_distance(items[item_id], texts[doc_id])
            <= len(items[item_id]) // 10
        )
