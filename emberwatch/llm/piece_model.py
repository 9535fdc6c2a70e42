"""SentencePiece model parsing and shared-prefix Viterbi segmentation."""

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_WHITESPACE_AS_SUFFIX_FIELD = 24
_ADDS_FIRST_MARK, _TRIMS_SPACES = 3, 4
# Subtracted from a Unigram model's lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10.0

_CACHE_ENTRIES = 2**17


class PieceModel:
    """A Unigram or BPE vocabulary.

    For a Unigram model, the best path has the highest sum of piece scores. BPE scores are merge
    ranks, so maximizing their sum would not reproduce the BPE segmentation. However, that
    segmentation is the only path in which every adjacent pair of pieces is unchanged when
    re-encoded on its own. A BPE transition therefore scores 0 for such pairs and -inf otherwise.
    """

    def __init__(self, serialized: bytes):
        self.normalize = SentencePieceProcessor(model_proto=serialized).normalize
        model = _parse_protobuf_fields(serialized)
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        entries = [_parse_protobuf_fields(entry) for entry in model[_PIECES]]
        self.pieces = [
            _get_last_field_value(entry, _TEXT, b"").decode() for entry in entries
        ]
        self.kinds = [_get_last_field_value(entry, _KIND, NORMAL) for entry in entries]
        self.trims_spaces = bool(_get_last_field_value(normalizer, _TRIMS_SPACES, True))
        self.hides_first_mark = self.trims_spaces or bool(
            _get_last_field_value(normalizer, _ADDS_FIRST_MARK, True)
        )
        model_type = _get_last_field_value(trainer, _MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or _get_last_field_value(
            trainer, _WHITESPACE_AS_SUFFIX_FIELD, False
        ):
            raise ValueError(
                "only Unigram and BPE models that mark word starts are supported"
            )
        if not set(self.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        ids_by_kind = defaultdict(dict)
        for piece_id, (piece, kind) in enumerate(zip(self.pieces, self.kinds)):
            ids_by_kind[kind][piece] = piece_id
        self.unknown_id = self.kinds.index(UNKNOWN)
        self._byte_ids = {
            parse_byte_piece(piece): piece_id
            for piece, piece_id in ids_by_kind[BYTE].items()
        }
        self._ids = {
            piece: (piece_id,) for piece, piece_id in ids_by_kind[NORMAL].items()
        }
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece))
        }
        self._scores = {
            piece: struct.unpack(
                "<f", _get_last_field_value(entries[piece_id], _SCORE, bytes(4))
            )[0]
            for piece, piece_id in ids_by_kind[NORMAL].items()
        }
        self._unknown_score = min(self._scores.values(), default=0) - _UNKNOWN_PENALTY
        memoize = lru_cache(_CACHE_ENTRIES)
        self._is_bpe = model_type == _BPE
        self._step = memoize(self._merge_step) if self._is_bpe else self._unigram_step
        self._endings = memoize(self._find_endings)
        self._merges = memoize(self._replay_merges)

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word's best segmentation.

        Iterating over sorted words is a depth-first traversal of their trie. ``states`` holds one
        state per node from the root to the current word: the best path's score, its last piece,
        that piece's ids, and the longest suffix that a later piece could still cover. Each word
        reuses the states of its common prefix with the previous word and computes only new nodes.
        """
        states, prev_word = [(0.0, "", (), "")], ""
        for word in sorted_words:
            prefix_length = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :]
            for character in word[prefix_length:]:
                states.append(self._extend(states, character))
            prev_word = word
            yield _backtrack_best_path(states)

    def _extend(self, states: list[tuple], character: str) -> tuple:
        """Compute the Viterbi state for the next character. Ties go to the longer piece."""
        open_suffix, candidates = self._endings(states[-1][3] + character)
        best_state = (-inf,)
        for piece, ids in candidates:
            score, prev_piece, _, _ = states[-len(piece)]
            score += self._step(prev_piece, piece)
            if score > best_state[0]:
                best_state = (score, piece, ids, open_suffix)
                if self._is_bpe:
                    break
        return best_state

    def _find_endings(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that starts a piece, and all suffix pieces, longest first."""
        *longer_suffixes, last_char = suffixes = [
            text[start:] for start in range(len(text))
        ]
        open_suffix = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        candidates = [
            (suffix, self._ids[suffix])
            for suffix in longer_suffixes
            if suffix in self._ids
        ]
        return open_suffix, [
            *candidates,
            (last_char, self._ids.get(last_char) or self._fallback(last_char)),
        ]

    def _fallback(self, character: str) -> tuple[int, ...]:
        if not self._byte_ids:
            return (self.unknown_id,)
        return tuple(self._byte_ids[byte] for byte in character.encode())

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        """Replay both pieces' merges, returning -inf if a cross-boundary merge applies first."""
        right = self._merges(piece)
        if not prev_piece or not right:
            return 0.0 if right else -inf
        left, i, j = self._merges(prev_piece), 0, 0
        while True:
            (left_rank, _, left_symbol), (right_rank, right_symbol, _) = (
                left[i],
                right[j],
            )
            boundary_rank = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return -inf
            if left_rank < right_rank:
                j += 1
            elif left_rank > -inf:
                i += 1
            else:
                return 0.0

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each BPE merge stage of a piece.

        The highest-scoring merge applies first, with ties going to the leftmost. Returns an empty
        list if the merges cannot produce the piece.
        """
        symbols, stages = list(piece), []
        while True:
            ranks = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_rank = max(ranks, default=-inf)
            stages.append((best_rank, symbols[0], symbols[-1]))
            if best_rank == -inf:
                return stages if len(symbols) == 1 else []
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)


def parse_byte_piece(piece: str) -> int:
    """Return the byte value of a byte-fallback piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _backtrack_best_path(states: list[tuple]) -> list[int]:
    """Backtrack from the final state and return the piece ids of the best path."""
    reversed_ids, end = [], len(states) - 1
    while end:
        _, piece, ids, _ = states[end]
        reversed_ids += ids[::-1]
        end -= len(piece)
    return reversed_ids[::-1]


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, start = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[start : start + size]
            offset = start + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while (byte := message[offset]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | byte << shift, offset + 1


def _get_last_field_value(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default
