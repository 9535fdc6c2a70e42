"""Substring deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed. All spans in the corpus are joined to the first
document that contains their hash, and sentences covered by any later occurrence are removed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from emberwatch.llm.batches import Batches, map_batches, iter_chunk_slices
from emberwatch.llm.corpus import KEYS, KEYS_SCHEMA, Corpus
from emberwatch.llm.grouping import with_group_aggregates
from emberwatch.sources.scratch import materialize

# A sentence ends at a newline, at [.!?] plus any closing quotes or brackets followed by whitespace,
# or at a full-width terminator. Trailing whitespace belongs to the sentence.
_SENTENCE_END = re.compile(r"""(?:\n|[.!?]["')\]]*\s|。|！|？)\s*""".encode())

# Hashes are truncated to 96 bits, which is enough for the trillions of spans in a large crawl.
_HASH_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
_SPANS_SCHEMA = f"{KEYS_SCHEMA}, start int, end int, echo boolean, high long, low int"
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class SpanRule:
    """Defines which runs of consecutive sentences count as spans.

    A span of ``sentences`` sentences starts at every sentence and is extended until it contains
    ``min_words`` words, since a few short sentences can repeat by chance. Shorter runs also count
    if they reach ``long_words`` words, so that sparsely punctuated passages are still detected.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError(f"all limits must be positive: {self}")

    def runs(self, word_counts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield spans as half-open ranges of sentence indices, ordered by start."""
        word_offsets = [0, *accumulate(word_counts)]
        for start in range(len(word_counts)):
            default_stop = start + self.sentences
            early_stop = bisect_left(
                word_offsets, word_offsets[start] + self.long_words
            )
            for stop in range(early_stop, min(default_stop, len(word_offsets))):
                yield start, stop
            stop = max(
                default_stop,
                bisect_left(word_offsets, word_offsets[start] + self.min_words),
            )
            if stop < len(word_offsets):
                yield start, stop


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sentence covered by a span that occurred earlier in any document.

    Adds ``kept_text``, its binary form ``kept_bytes``, and ``removed``, the deleted byte ranges.
    Spans are compared by their words, ignoring whitespace. The first occurrence is the earliest
    one in the document with the smallest id, nulls last. Rows that share an id, including duplicate
    rows, tie and are not deduplicated against each other. Null text stays null, text without spans
    is unchanged, and long text is not truncated. An empty input returns no rows.
    """
    corpus = Corpus(docs, id_column, text_column)
    texts = corpus.rows.select(*KEYS, F.col("text").cast("binary"))
    spans = materialize(
        map_batches(texts, partial(_hash_spans, rule=rule), _SPANS_SCHEMA)
    )
    shared_spans = with_group_aggregates(
        spans.filter("NOT echo"),
        ["high", "low"],
        {"first_doc": F.min("doc_key"), "occurrences": F.count("*")},
        spread_by=KEYS,
        having=F.col("occurrences") > 1,
    )
    range_columns = [*KEYS, "start", "end"]
    cross_doc_duplicates = shared_spans.filter("doc_key > first_doc").select(
        range_columns
    )
    return corpus.cut(
        cross_doc_duplicates.union(spans.filter("echo").select(range_columns))
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Iterator[list]:
    """Emit one row per span with its hash. ``echo`` flags repeats within the same text."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            chunk = batch[chunk_slice]
            span_fields, digests = [], []
            for row, text in enumerate(chunk["text"].to_pylist()):
                seen = set()
                for start, end, digest in _iter_spans(text or b"", rule):
                    span_fields += row, start, end, digest in seen
                    digests.append(digest)
                    seen.add(digest)
            rows, starts, ends, is_repeat = (
                np.array(span_fields, np.int32).reshape(-1, 4).T
            )
            hashes = np.frombuffer(b"".join(digests), _HASH_DTYPE)
            keys = [chunk[key].take(rows) for key in KEYS]
            yield [
                *keys,
                starts,
                ends,
                is_repeat > 0,
                hashes["high"].copy(),
                hashes["low"].copy(),
            ]


def _iter_spans(text: bytes, rule: SpanRule) -> Iterator[tuple[int, int, bytes]]:
    text_start = len(text) - len(text.lstrip())
    bounds = [
        text_start,
        *(match.end() for match in _SENTENCE_END.finditer(text, text_start)),
    ]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    sentences = [
        b" ".join(text[start:end].split()) for start, end in zip(bounds, bounds[1:])
    ]
    for first, stop in rule.runs([sentence.count(b" ") + 1 for sentence in sentences]):
        yield bounds[first], bounds[stop], xxh3_128_digest(
            b" ".join(sentences[first:stop])
        )
