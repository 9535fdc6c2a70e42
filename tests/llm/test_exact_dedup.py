import hashlib
import random
import re
from collections import Counter

import pytest

from emberwatch.llm import exact_dedup, grouping, jobs
from emberwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from emberwatch.sources.scratch import materialize
from tests.llm.support import make_documents, make_edge_case_rows, random_text, results
from tests.support import assert_matches_statement, group_by, tuples


def brute_force(pairs) -> Counter:
    expected = Counter()
    for text, group in group_by(pairs, lambda pair: pair[1] or "").items():
        ids = sorted((doc_id for doc_id, _ in group), key=lambda x: (x is not None, x))
        for rank, doc_id in enumerate(ids, 1):
            expected[
                doc_id, ids[-1], len(ids), rank == len(ids), sha256_digest(text)
            ] += 1
    return expected


def sha256_digest(text: str | None) -> bytes:
    return hashlib.sha256((text or "").encode()).digest()


@pytest.mark.parametrize("sieve_words", [1, grouping.SIEVE_WORDS])
def test_distinguishes_texts_by_length_prefix_or_suffix(
    spark, large_scale_paths, monkeypatch, sieve_words
):
    monkeypatch.setattr(grouping, "SIEVE_WORDS", sieve_words)
    prefix = "s" * 300
    texts = [
        "a",
        "b",
        "A",
        "a ",
        prefix + "x",
        prefix + "y",
        prefix + "x",
        *["hot"] * 200,
    ]
    pairs = [*enumerate(texts), *make_edge_case_rows()]
    docs = make_documents(spark, pairs)
    expected = brute_force(pairs)
    assert Counter(tuples(find_exact_duplicate_groups(docs))) == expected
    deduplicated = results(drop_exact_duplicates(docs), "doc_id", "text").elements()
    assert Counter(
        (doc_id, sha256_digest(text)) for doc_id, text in deduplicated
    ) == Counter(
        (doc_id, digest) for doc_id, *_, is_kept, digest in expected if is_kept
    )


def test_finding_duplicate_groups_does_not_materialize_text(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(
        exact_dedup, "materialize", lambda df: tables.append(df) or materialize(df)
    )
    assert (
        find_exact_duplicate_groups(make_documents(spark, enumerate("aab")))
        .where("kept")
        .count()
        == 2
    )
    assert tables and not any("text" in table.columns for table in tables)


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(
        exact_dedup, "materialize", lambda df: tables.append(df) or materialize(df)
    )
    rng = random.Random(2)
    texts = [*(random_text(rng, 40) for _ in range(300)), "same-1", "same-2", "same-1"]
    docs = make_documents(spark, enumerate(texts))
    deduplicated = drop_exact_duplicates(docs, prefix_bytes=4)
    assert deduplicated.columns == docs.columns and deduplicated.count() == 302
    (hashed,) = (table for table in tables if "digest" in table.columns)
    blocking_keys = [(len(text.encode()), text.encode()[:4]) for text in texts]
    candidates = [
        doc_id
        for doc_id, key in enumerate(blocking_keys)
        if blocking_keys.count(key) > 1
    ]
    assert (
        sorted(row.doc for row in hashed.collect()) == candidates
        and len(candidates) < 10
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*tables, deduplicated]
    ]
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_empty_table(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_data):
    job = jobs.find_exact_copies
    assert_matches_statement(job, job(spark, sample_data), sample_data)
