"""Suffix-array deduplication: remove every long substring that occurs more than once.

A corpus-wide suffix array would not fit on one machine, and is not needed. Two suffixes can only
have the same *window* (their first ``length`` bytes) if they have the same minimizer, so suffixes
partition into independent q-gram buckets. Adjacent suffixes usually share a bucket and are shuffled
together as one *piece* of text. Spark counts the pieces per bucket, drops singleton buckets and
distributes the rest to tasks, which sort them by bucket-pointer refinement on the raw bytes. Hashes
are only used for partitioning, so the result is exact.

Identical pieces are marked as repeats and deduplicated both before and after the shuffle. A bucket
too large for one task, such as for a passage found in a third of the corpus, is salted instead of
sorted, and its distinct pieces are rebucketed by a longer q-gram.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.batches import (
    Batches,
    rows_to_columns,
    as_rows,
    map_batches,
    pack_texts,
    iter_chunk_slices,
)
from emberwatch.llm.corpus import KEYS, KEYS_SCHEMA, Corpus
from emberwatch.llm.grouping import split_by_bloom_filter, with_group_aggregates
from emberwatch.llm.suffix_sorting import minimizer_runs, find_repeated_windows
from emberwatch.sources.scratch import materialize

MAX_BUCKET_PIECES = 512

_NARROWING = 7
_CUT_BYTES = 2**22
_SORT_BYTES = 48 * 2**10
_OUTCOMES_PER_BATCH = 10_000

_SOURCE_COLUMNS = (*KEYS, "offset")
_RUNS_SCHEMA = f"{KEYS_SCHEMA}, offset int, start int, end int, bucket long"
# Each row is a repeated byte range if text is null, and otherwise a piece to rebucket.
_OUTCOMES_SCHEMA = f"{KEYS_SCHEMA}, start int, end int, text binary"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``length`` UTF-8 bytes.

    Adds ``removed`` (the maximal deleted byte ranges), ``kept_bytes`` and ``kept_text``, in which a
    split character appears as U+FFFD. All occurrences are removed, so no tie-breaking is needed.
    Occurrences may overlap or share a document, but never cross documents. Each row is a separate
    document, so duplicate rows match each other, and ids may be null or non-unique. Null text stays
    null, text shorter than ``length`` is unchanged, and long text is not truncated. An empty input
    returns no rows. ``max_bucket_pieces`` limits the size of a sort and does not affect the result.
    """
    if length < 1 or max_bucket_pieces < 2:
        raise ValueError(
            "the length must be positive, and a bucket must hold two pieces"
        )
    corpus = Corpus(docs, id_column, text_column)
    sources = corpus.rows.select(
        *KEYS, F.lit(0).alias("offset"), F.col("text").cast("binary")
    )
    gram, ranges = max(length // 4, 1), []
    while True:
        pieces = _find_candidate_pieces(sources, length, gram)
        outcomes = materialize(_sort_buckets(pieces, length, max_bucket_pieces))
        ranges.append(outcomes.filter("text IS NULL").drop("text"))
        sources = outcomes.filter("text IS NOT NULL").selectExpr(
            *KEYS, "start AS offset", "text"
        )
        if sources.isEmpty():
            return corpus.cut(reduce(DataFrame.union, ranges))
        gram = length - (length - gram) // _NARROWING


def _find_candidate_pieces(sources: DataFrame, length: int, gram: int) -> DataFrame:
    """Extract only the pieces that share a ``bucket``, along with that bucket's ``size``."""
    runs = materialize(
        map_batches(
            sources, partial(_find_runs, length=length, gram=gram), _RUNS_SCHEMA
        )
    )
    candidate_runs = with_group_aggregates(
        runs,
        ["bucket"],
        {"size": F.count("*")},
        spread_by=[*_SOURCE_COLUMNS, "start"],
        having=F.col("size") > 1,
    )
    runs_agg = F.collect_set(F.struct("start", "end", "bucket", "size"))
    runs_by_source = materialize(
        candidate_runs.groupBy(*_SOURCE_COLUMNS).agg(runs_agg.alias("runs"))
    )
    candidate_sources, _ = split_by_bloom_filter(
        sources, runs_by_source, _SOURCE_COLUMNS
    )
    schema = f"bucket long, size long, is_repeated boolean, {_OUTCOMES_SCHEMA}"
    return map_batches(
        candidate_sources.join(runs_by_source, list(_SOURCE_COLUMNS)),
        _extract_pieces,
        schema,
    )


def _sort_buckets(pieces: DataFrame, length: int, max_pieces: int) -> DataFrame:
    row_hash = F.xxhash64(*KEYS, "start", "size")
    salted_key = F.xxhash64(
        "bucket", F.pmod(row_hash, F.ceil(F.col("size") / max_pieces))
    )
    keyed_pieces = pieces.select(
        F.when(F.isnull("text"), row_hash).otherwise(salted_key).alias("group"),
        (F.col("size") <= max_pieces).alias("is_whole"),
        "is_repeated",
        *KEYS,
        "start",
        "end",
        "text",
    )
    sorted_pieces = keyed_pieces.repartition("group").sortWithinPartitions(
        "group", "is_whole"
    )
    return map_batches(
        sorted_pieces, partial(_deduplicate_buckets, length=length), _OUTCOMES_SCHEMA
    )


def _find_runs(batches: Batches, length: int, gram: int) -> Iterator[list]:
    for batch in batches:
        rows, *runs = minimizer_runs(*pack_texts(batch["text"]), length, gram)
        yield [*(batch[name].take(rows) for name in _SOURCE_COLUMNS), *runs]


def _extract_pieces(batches: Batches) -> Iterator[list]:
    """Emit one row per piece. Among duplicates within a chunk, only the first keeps its text."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CUT_BYTES):
            chunk = batch[chunk_slice]
            rows = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
            start, end, bucket, size = (
                f.to_numpy() for f in chunk["runs"].flatten().flatten()
            )
            texts, offset = chunk["text"].to_pylist(), chunk["offset"].to_numpy()[rows]
            locations = zip(rows.tolist(), start.tolist(), end.tolist())
            pieces = [texts[row][first:stop] for row, first, stop in locations]
            counts = Counter(pieces)
            is_repeated = [counts[piece] > 1 for piece in pieces]
            deduped_texts = [
                piece if counts.pop(piece, 0) else None for piece in pieces
            ]
            keys = [chunk[key].take(rows) for key in KEYS]
            yield [
                bucket,
                size,
                is_repeated,
                *keys,
                offset + start,
                offset + end,
                deduped_texts,
            ]


def _deduplicate_buckets(batches: Batches, length: int) -> Iterator[list]:
    """Emit repeated byte ranges, plus the distinct pieces of salted buckets for rebucketing.

    Unsalted buckets are buffered and sorted a few at a time.
    """
    outcomes, pending, pending_bytes = [], [], 0
    rows = chain.from_iterable(map(as_rows, batches))
    for (_, is_whole), group in groupby(rows, itemgetter(0, 1)):
        first_locations, duplicate_texts = {}, set()
        for _, _, is_repeated, *location, text in group:
            is_first = (
                text is not None
                and first_locations.setdefault(text, location) is location
            )
            if is_repeated or not is_first:
                duplicate_texts.add(text)
            if not is_first:
                outcomes.append((*location, None))
            if len(outcomes) >= _OUTCOMES_PER_BATCH:
                yield rows_to_columns(outcomes)
                outcomes = []
        duplicate_texts.discard(None)
        outcomes += [(*first_locations[text], None) for text in duplicate_texts]
        distinct_pieces = [
            (*location, text) for text, location in first_locations.items()
        ]
        if not is_whole:
            outcomes += distinct_pieces
        elif len(duplicate_texts) < len(distinct_pieces):
            pending += distinct_pieces
            pending_bytes += sum(map(len, first_locations))
        if pending_bytes >= _SORT_BYTES:
            outcomes += _find_repeated_ranges(pending, length)
            pending, pending_bytes = [], 0
    yield rows_to_columns([*outcomes, *_find_repeated_ranges(pending, length)])


def _find_repeated_ranges(pieces: list[tuple], length: int) -> Iterable[tuple]:
    """Yield the byte ranges covered by windows that occur more than once in these pieces."""
    data, bounds = pack_texts(pa.array([text for *_, text in pieces], pa.binary()))
    starts = find_repeated_windows(data, bounds, length)
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (np.diff(piece_indices) > 0) | (np.diff(starts) > length)
    offsets = starts - bounds[piece_indices]
    is_end = np.roll(is_start, -1)
    for index, first, last in zip(
        piece_indices[is_start], offsets[is_start].tolist(), offsets[is_end].tolist()
    ):
        doc_key, text_key, start, *_ = pieces[index]
        yield doc_key, text_key, start + first, start + last + length, None
