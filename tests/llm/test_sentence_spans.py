import random
from collections import Counter

import pytest

from emberwatch.llm import jobs
from emberwatch.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    random_text,
    results,
    read_table_rows,
)
from tests.support import group_by, rows


def brute_force(texts: list[list[str]], rule: SpanRule) -> list[str]:
    """Scan the documents in order and remove sentence spans that have already been seen."""
    seen, deduped_texts = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple("".join(sentences[start:stop]).split())
                has_min_sentences = stop - start >= rule.sentences
                if len(span) >= (
                    rule.min_words if has_min_sentences else rule.long_words
                ):
                    if span in seen:
                        duplicate_indices.update(range(start, stop))
                    seen.add(span)
                    if has_min_sentences:
                        break
        deduped_texts.append(
            "".join(s for i, s in enumerate(sentences) if i not in duplicate_indices)
        )
    return deduped_texts


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(2, 1, 12)], ids=["default", "pairs"]
)
def test_span_dedup_matches_brute_force(spark, large_scale_paths, rule):
    rng = random.Random(4)
    sentence_pool = [
        random_text(rng, rng.choice([1, 3, 8, 25, 45])) + rng.choice(".!?")
        for _ in range(14)
    ]
    texts = [
        [
            s + rng.choice([" ", "\n", " \t\n"])
            for s in rng.choices(sentence_pool, k=rng.randrange(12))
        ]
        for _ in range(150)
    ]
    deduped_df = remove_repeated_spans(
        make_documents(spark, enumerate(map("".join, texts))), rule
    )
    assert results(deduped_df, "doc_id", "kept_text") == Counter(
        enumerate(brute_force(texts, rule))
    )


def test_reports_byte_ranges_for_duplicates_within_and_across_documents(spark):
    passage = "Één. Twee? «Drie»!\n"
    docs = make_documents(spark, [(2, f"Mine. {passage}Also mine."), (1, passage * 2)])
    n_bytes = len(passage.encode())
    deduped_df = remove_repeated_spans(docs, SpanRule(min_words=3))
    assert results(deduped_df, "doc_id", "kept_text", "removed") == {
        (1, passage, ((n_bytes, 2 * n_bytes),)): 1,
        (2, "Mine. Also mine.", ((6, 6 + n_bytes),)): 1,
    }


def test_edge_cases_remove_only_spans_duplicated_from_lower_doc_ids(spark):
    input_rows = make_edge_case_rows()
    duplicate_text = dict(input_rows)[-7]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, duplicate_text) else text)
        for doc_id, text in input_rows
    ]
    deduped_df = remove_repeated_spans(make_documents(spark, input_rows))
    assert results(deduped_df, "doc_id", "kept_text") == Counter(expected)
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_report_removes_duplicate_text_and_leaves_most_documents_unchanged(
    spark, sample_data
):
    docs = read_table_rows(sample_data, "documents")
    report = {
        r["doc_id"]: r for r in rows(jobs.cut_repeated_sentences(spark, sample_data))
    }
    long_docs_by_text = group_by(
        (d for d in docs if len(d["text"].split()) > 100), lambda d: d["text"]
    )
    duplicate_ids = [
        doc_id
        for group in long_docs_by_text.values()
        for doc_id in sorted(d["doc_id"] for d in group)[1:]
    ]
    assert len(report) == len(docs) and duplicate_ids
    assert all(
        report[doc_id]["n_removed"] > 0.9 * report[doc_id]["n_bytes"]
        for doc_id in duplicate_ids
    )
    assert sum(report[d["doc_id"]]["kept_text"] == d["text"] for d in docs) > 0.7 * len(
        docs
    )
