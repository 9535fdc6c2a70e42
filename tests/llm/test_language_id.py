import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwatch.llm import jobs, language_id
from emberwatch.llm.language_id import (
    fit_profiles,
    identify_language,
    filter_by_language,
)
from emberwatch.operators.frames import create_small_dataframe
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    results,
    read_table_rows,
)
from tests.support import rows

# Synthetic training sentences, plus rows that training must ignore.
LABELLED_TEXTS = [
    ("the weather is fine and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen in dem Garten", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    ("the the the", None),
    (None, "fr"),
    ("12 34", "es"),
]


def fit_test_profiles(spark, labelled_texts, partitions: int = 2, **options):
    train_df = create_small_dataframe(spark, labelled_texts, "text string, lang string")
    return fit_profiles(train_df.repartition(partitions), **options)


def test_profile_is_weighted_sum_of_ngram_vectors(spark):
    letter_vectors = dict(
        zip(" ab", language_id._letter_vectors(np.array([32, 97, 98]), 2048, 0))
    )

    def encode_ngram(ngram: str) -> np.ndarray:
        return np.prod(
            [np.roll(letter_vectors[c], 2 - pos) for pos, c in enumerate(ngram)], axis=0
        )

    counts = {" ab": 2, "ab ": 2, "b a": 1}
    expected = sum(
        np.ceil(1024 * (n / 5) ** 0.5) * encode_ngram(ngram)
        for ngram, n in counts.items()
    )
    assert (fit_test_profiles(spark, [("Ab, 7 ab!", "x")]).prototypes == expected).all()


def test_identifies_and_filters_by_language(spark):
    profiles = fit_test_profiles(spark, LABELLED_TEXTS)
    assert profiles.languages == ("de", "en", "ru")
    assert (
        fit_test_profiles(spark, LABELLED_TEXTS[::-1], 5).prototypes
        == profiles.prototypes
    ).all()

    texts = [
        "THE GARDEN IS FINE",
        "die Kinder sind schön",
        "дети в саду",
        "qzx vjq",
        "1 + 1",
    ]
    docs = make_documents(
        spark, enumerate([*texts, "0 " * 400_000 + "die Kinder spielen"])
    )
    predicted = dict(
        results(identify_language(docs, profiles), "doc_id", "lang_pred").keys()
    )
    assert [predicted[doc_id] for doc_id in (0, 1, 2, 4, 5)] == [
        "en",
        "de",
        "ru",
        "und",
        "de",
    ]
    filtered = filter_by_language(
        docs, profiles, min_score=0.15, languages=["en", "ru"]
    )
    assert filtered.columns == docs.columns and results(filtered, "doc_id") == {
        (0,): 1,
        (2,): 1,
    }


def test_downsamples_only_languages_above_row_limit(spark):
    english, german = LABELLED_TEXTS[:2]
    single_text_norms = np.abs(
        fit_test_profiles(spark, [english, german]).prototypes
    ).sum(axis=1)

    def count_training_texts(limit: int | None) -> list[float]:
        profiles = fit_test_profiles(
            spark, [english] * 2000 + [german] * 30, rows_per_language=limit
        )
        return (np.abs(profiles.prototypes).sum(axis=1) / single_text_norms).tolist()

    assert count_training_texts(None) == count_training_texts(2000) == [30, 2000]
    assert count_training_texts(200) == [30, pytest.approx(200, abs=50)]


def test_handles_edge_case_rows_and_tied_scores(spark):
    profiles = fit_test_profiles(
        spark, [("baceki lomu", "second"), ("baceki lomu", "first")]
    )
    docs = make_documents(spark, make_edge_case_rows()).withColumn(
        "score", F.lit("replaced")
    )
    actual = results(identify_language(docs, profiles), "text", "lang_pred", "score")
    assert actual.total() == len(make_edge_case_rows()) and len(actual) == len(
        {t for _, t in make_edge_case_rows()}
    )
    for text, language, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (language, 0 < score <= 1) == (
            ("first", True) if has_letter else ("und", False)
        )


def test_handles_empty_inputs_and_enforces_language_limit(spark, monkeypatch):
    empty_profiles = fit_test_profiles(spark, [])
    docs = make_documents(spark, [(1, "word")])
    assert results(identify_language(docs, empty_profiles), "lang_pred", "score") == {
        ("und", 0.0): 1
    }
    assert filter_by_language(docs, empty_profiles, 0).collect() == []
    assert identify_language(make_documents(spark, []), empty_profiles).collect() == []
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_test_profiles(spark, LABELLED_TEXTS)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    labels = {d["doc_id"]: d["lang"] for d in read_table_rows(sample_data, "documents")}
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    docs = jobs.read_table(spark, sample_data, "documents")
    masked_label = F.when(F.col("doc_id").isin(*held_out), "leak").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(f"{tmp_path}/documents.parquet")

    report = rows(jobs.identify_languages(spark, str(tmp_path)))
    assert {r["doc_id"] for r in report if r["held_out"]} == held_out
    assert len(report) == len(labels) and all(r["lang_pred"] != "leak" for r in report)
    num_correct = sum(
        r["lang_pred"] == labels[r["doc_id"]] for r in report if r["held_out"]
    )
    assert num_correct > 0.95 * len(held_out)
