"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows up to k edits is split into k + 1 pieces. At least one piece must be unedited,
so any substring within k edits contains an exact match for a piece. An Aho-Corasick automaton finds
all exact piece hits in one pass over the corpus, and Myers' bit-parallel edit distance verifies them.

Most hits are false positives. By the same pigeonhole argument, some *block* of g adjacent pieces
has fewer than g edits, so hits are first verified against their block. A block fits in a machine
word, so this check is vectorized over thousands of hits. Only the remaining candidates are verified
against the full item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.batches import (
    Batches,
    rows_to_columns,
    normalize_texts,
    map_batches,
    merge_ranges,
    iter_chunk_slices,
)
from emberwatch.llm.corpus import KEYS, KEYS_SCHEMA, Corpus
from emberwatch.sources.scratch import materialize

ERROR_RATE = 0.1
ITEM_BYTES_PER_PASS = 2**21

_PIECES_PER_BLOCK = 4
_WORD_BITS = 64
# Block matching compares code points modulo this number, which can only lower the edit distance.
_CHARACTER_CLASSES = 128
_HITS_PER_BATCH = 2**13
_CHUNK_BYTES = 2**19


def mark_contaminated(
    docs_df: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` (each matched ``item_id`` and its minimum ``distance``).

    ``items`` has an integer ``item_id`` and a ``text``. Both sides are lowercased, and each run of
    non-alphanumeric characters is collapsed to one space. An item matches if a substring of the
    document is within ``floor(error_rate * item length)`` edits of it.

    On either side, texts that are null, empty or have no words never match. Long texts are not
    truncated. Ids may be null or duplicated: each document row is checked on its own text, and
    items that share an id count as one. With no items every document is uncontaminated, and with
    no documents the result is empty. Items are sent to tasks in batches of about
    ``item_bytes_per_pass``, so a larger benchmark takes more corpus scans rather than more memory.
    """
    corpus = Corpus(docs_df, id_column, text_column)
    joined_df = corpus.attach(
        _find_matches(corpus, items, error_rate, item_bytes_per_pass)
    )
    matches = F.col("matches")
    return corpus.restore(
        joined_df,
        {
            "contaminated": matches.isNotNull(),
            "matches": F.coalesce(matches, F.array()),
        },
    )


def drop_contaminated(
    docs_df: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, preserving the input columns."""
    corpus = Corpus(docs_df, id_column, text_column)
    joined_df = corpus.attach(
        _find_matches(corpus, items, error_rate, item_bytes_per_pass)
    )
    return corpus.restore(joined_df.filter("matches IS NULL"))


def _find_matches(
    corpus: Corpus, items: DataFrame, error_rate: float, bytes_per_pass: int
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    texts_df = corpus.rows.select(*KEYS, F.make_valid_utf8("text").alias("text"))
    schema = f"{KEYS_SCHEMA}, item_id long, distance int"
    pass_results = [
        materialize(
            map_batches(
                texts_df,
                partial(_scan_for_matches, items=item_batch, error_rate=error_rate),
                schema,
            )
        )
        for item_batch in _iter_item_batches(items, bytes_per_pass)
    ]
    matches_df = reduce(DataFrame.union, pass_results)
    min_distance_df = matches_df.groupBy(*KEYS, "item_id").agg(
        F.min("distance").alias("distance")
    )
    matches = F.array_sort(F.collect_list(F.struct("item_id", "distance")))
    return materialize(min_distance_df.groupBy(*KEYS).agg(matches.alias("matches")))


def _iter_item_batches(items: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Measure the total size, then collect the distinct items in batches of about ``max_bytes``."""
    texts_df = items.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    non_empty_df = texts_df.filter("text != ''")
    total_bytes = non_empty_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_batches = total_bytes // max_bytes + 1
    for batch_idx in range(num_batches):
        batch_df = non_empty_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches)) == batch_idx
        )
        yield [tuple(item) for item in batch_df.distinct().collect()]


def _scan_for_matches(
    batches: Batches, items: list[tuple], error_rate: float
) -> Iterator[list]:
    index = PieceIndex([text for _, text in items], error_rate)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            doc_keys, text_keys, texts = (
                column.to_pylist() for column in batch[chunk].columns
            )
            yield rows_to_columns(
                (doc_keys[row_idx], text_keys[row_idx], items[item_idx][0], distance)
                for row_idx, item_idx, distance in index.search(texts)
            )


class PieceIndex:
    """An Aho-Corasick index of benchmark item pieces, with bitmasks for block verification."""

    def __init__(self, items: list[str], error_rate: float):
        code_points, offsets = normalize_texts(items, str.isalnum)
        self._items = [
            _decode_code_points(code_points[a:b]).strip()
            for a, b in zip(offsets, offsets[1:])
        ]
        self._budgets = [
            int(Fraction(str(error_rate)) * len(item)) for item in self._items
        ]

        pieces = []
        blocks = []
        indices_by_piece = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            split_points = [
                len(item) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for first_piece in range(
                0, max_edits + 1 if item else 0, _PIECES_PER_BLOCK
            ):
                bounds = split_points[first_piece : first_piece + _PIECES_PER_BLOCK + 1]
                block = item[bounds[0] : bounds[-1]][:_WORD_BITS]
                for start, end in zip(bounds, bounds[1:]):
                    indices_by_piece[item[start:end]].append(len(pieces))
                    pieces.append(
                        (
                            item_idx,
                            end,
                            len(blocks),
                            bounds[0],
                            len(block),
                            len(bounds) - 2,
                        )
                    )
                blocks.append(block)
        self._pieces = np.array(pieces, np.int64)

        self._masks = np.zeros((len(blocks), _CHARACTER_CLASSES), np.uint64)
        for block_idx, block in enumerate(blocks):
            masks = _position_masks(
                ord(character) % _CHARACTER_CLASSES for character in block
            )
            self._masks[block_idx, list(masks)] = list(masks.values())

        self._automaton = ahocorasick.Automaton()
        for piece, piece_indices in indices_by_piece.items():
            self._automaton.add_word(piece, piece_indices)
        self._automaton.make_automaton()

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each match."""
        if not len(self._pieces):
            return
        code_points, offsets = normalize_texts(texts, str.isalnum)
        joined_text = _decode_code_points(code_points)
        windows = defaultdict(set)
        for hit_pos, item_idx, start in self._promising_hits(code_points, joined_text):
            row_idx = int(np.searchsorted(offsets, hit_pos, "right")) - 1
            max_edits, end = self._budgets[item_idx], start + len(self._items[item_idx])
            # Exclude the padding spaces added during normalization.
            window = max(start - max_edits, offsets[row_idx] + 1), min(
                end + max_edits, offsets[row_idx + 1] - 1
            )
            windows[row_idx, item_idx].add(window)
        for (row_idx, item_idx), ranges in windows.items():
            passages = (joined_text[start:end] for start, end in merge_ranges(ranges))
            distance = min(
                substring_edit_distance(self._items[item_idx], text)
                for text in passages
            )
            if distance <= self._budgets[item_idx]:
                yield row_idx, item_idx, distance

    def _promising_hits(
        self, code_points: np.ndarray, text: str
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, item index, implied item start) for hits that pass the block filter."""
        piece_hits = (
            (end, piece_idx)
            for end, piece_indices in self._automaton.iter(text)
            for piece_idx in piece_indices
        )
        flat_hits = chain.from_iterable(piece_hits)
        char_classes = (code_points % _CHARACTER_CLASSES).astype(np.uint8)
        while len(
            hits := np.fromiter(islice(flat_hits, 2 * _HITS_PER_BATCH), np.int64)
        ):
            hit_pos = hits[::2]
            pieces = self._pieces[hits[1::2]]
            item_idx, piece_end, block_idx, block_start, block_length, max_edits = (
                pieces.T
            )
            item_start = hit_pos + 1 - piece_end
            window_start, mask_offset = (
                item_start + block_start - max_edits,
                block_idx * _CHARACTER_CLASSES,
            )
            masks = (
                self._masks.take(
                    mask_offset + char_classes.take(window_start + step, mode="clip")
                )
                for step in range((block_length + 2 * max_edits).max())
            )
            is_match = (
                reduce(
                    np.minimum,
                    _iter_myers_distances(masks, block_length.astype(np.uint64)),
                )
                <= max_edits
            )
            yield from zip(
                hit_pos[is_match].tolist(),
                item_idx[is_match].tolist(),
                item_start[is_match].tolist(),
            )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to a substring of ``text``."""
    masks = _position_masks(pattern)
    return min(
        _iter_myers_distances(
            (masks.get(character, 0) for character in text), len(pattern)
        )
    )


def _iter_myers_distances(
    masks: Iterable, pattern_length: int | np.ndarray
) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``masks`` holds, for each text character, a bitmask of its positions in the pattern. Python
    integers handle one pattern of any length; arrays handle many patterns of up to one machine
    word each.
    """
    high_bit = pattern_length - 1
    all_ones = ((1 << high_bit) - 1) * 2 + 1
    # vp/vn and hp/hn mark the positive/negative vertical and horizontal deltas of the DP matrix;
    # d0 marks zero diagonal deltas.
    vp = all_ones
    vn = all_ones ^ all_ones
    distance = pattern_length
    yield distance
    for eq in masks:
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp >> high_bit & 1) - (hn >> high_bit & 1)
        hp = hp << 1
        vp = (hn << 1 | ~(d0 | hp)) & all_ones
        vn = d0 & hp & all_ones
        yield distance


def _position_masks(symbols: Iterable) -> dict:
    masks = defaultdict(int)
    for position, symbol in enumerate(symbols):
        masks[symbol] |= 1 << position
    return masks


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")
