"""SentencePiece encoding and decoding that produces the same ids as the SentencePiece library.

Each task splits its normalized texts into words, sorts the distinct words and runs a single Viterbi
search over their trie. Each word is therefore segmented once per batch, and each prefix once for
all words that share it. No shuffle is required.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.batches import (
    sizes_to_offsets,
    pack_texts,
    iter_chunk_slices,
    unpack_texts,
    use_small_batches,
)
from emberwatch.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    WORD_BOUNDARY_MARKER,
    PieceModel,
    parse_byte_piece,
)
from emberwatch.llm.vocabularies import read_vocabulary

# The text that SentencePiece emits when decoding the unknown piece.
_UNKNOWN_SURFACE = " ⁇ "
# The Viterbi search runs once per batch. All other steps run per chunk to keep arrays small.
_PART_BYTES = 2**18
_WORDS_PER_BATCH = 2**12


def encode(
    docs: DataFrame, model_path: str, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, if ``verify`` is set, ``round_trip``: whether they decode to the text.

    Null text yields nulls, empty text yields no ids, and long text is not truncated. Rows are
    encoded independently, so document ids and duplicate rows have no effect, and an empty input
    returns no rows. Out-of-vocabulary characters fall back to byte pieces if the model has them,
    and to the unknown id otherwise. The round trip fails for text that contains such an unknown
    character, the word boundary marker U+2581, or anything that the model normalizes.
    """
    use_small_batches(docs.sparkSession)
    model_bytes = read_vocabulary(model_path)

    @F.arrow_udf("token_ids array<int>, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_bytes)
        for batch in filter(len, batches):
            chunks = [
                batch[chunk_slice]
                for chunk_slice in iter_chunk_slices(batch, _PART_BYTES)
            ]
            for texts, ids in zip(chunks, codec.encode_together(chunks)):
                matches = (
                    pc.equal(codec.decode(ids), texts)
                    if verify
                    else pa.nulls(len(ids), "bool")
                )
                yield pa.StructArray.from_arrays(
                    [ids, matches], ["token_ids", "round_trip"]
                )
            pa.default_memory_pool().release_unused()

    result = encode_udf(F.make_valid_utf8(text_column))
    output_columns = ["token_ids", "round_trip"] if verify else ["token_ids"]
    return docs.withColumns({name: result[name] for name in output_columns})


def decode(
    docs: DataFrame, model_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``. A null list decodes to null, and an empty list to an empty string.

    Control ids produce no output. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD.
    """
    use_small_batches(docs.sparkSession)
    model_bytes = read_vocabulary(model_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceCodec(model_bytes).decode, batches)

    return docs.withColumn("decoded_text", decode_udf(ids_column))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        self._model = PieceModel(model_bytes)
        entries = list(zip(self._model.pieces, self._model.kinds))
        surfaces = [_surface(piece, kind) for piece, kind in entries]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_marked = np.array(
            [p.startswith(WORD_BOUNDARY_MARKER) and k == NORMAL for p, k in entries]
        )

        # Split words between characters that are never adjacent in any piece. This holds before
        # every boundary marker and around most punctuation, which keeps word cardinality low.
        self._parts_words = np.ones((256, 256), bool)
        self._parts_words[:, 0x80:0xC0] = False
        normal_pieces = (piece.encode() for piece, kind in entries if kind == NORMAL)
        for pair in {pair for piece in normal_pieces for pair in zip(piece, piece[1:])}:
            self._parts_words[pair] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        return next(self.encode_together([texts]))

    def encode_together(self, chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token id lists for each chunk of texts, sharing a single Viterbi search."""
        split_chunks = [self._words(texts) for texts in chunks]
        vocabularies = [words.dictionary for words, _ in split_chunks]
        distinct = pa.concat_arrays(vocabularies).dictionary_encode()
        paths = self._paths(distinct.dictionary)
        offsets = sizes_to_offsets([len(vocabulary) for vocabulary in vocabularies])
        for texts, (words, bounds), offset in zip(chunks, split_chunks, offsets):
            word_paths = paths.take(distinct.indices[offset:].take(words.indices))
            ids = word_paths.flatten().to_numpy()
            id_bounds = word_paths.offsets.to_numpy()[bounds]
            ids, id_bounds = self._merge_unknowns(ids, id_bounds)
            yield pa.ListArray.from_arrays(
                id_bounds.astype(np.int32), ids, mask=texts.is_null()
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = self._model.unknown_id
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unknown_id)
        data, piece_bounds = pack_texts(self._surfaces.take(ids))
        bounds = piece_bounds[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        to_strip = np.flatnonzero((starts < ends) & self._model.hides_first_mark)
        while len(to_strip):
            first = np.searchsorted(piece_bounds, starts[to_strip], "right") - 1
            starts[to_strip] += self._is_marked[ids[first]]
            still_blank = (starts[to_strip] == piece_bounds[first + 1]) & (
                starts < ends
            )[to_strip]
            to_strip = to_strip[still_blank & self._model.trims_spaces]
        texts = [
            data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts, ends)
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of normalized words and each text's offsets into it."""
        normalized = [self._model.normalize(text or "") for text in texts.to_pylist()]
        data, bounds = pack_texts(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words[data[:-1], data[1:]]
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return unpack_texts(data, word_bounds).dictionary_encode(), np.searchsorted(
            word_bounds, bounds
        )

    def _paths(self, words: pa.Array) -> pa.Array:
        """Segment distinct words in sorted order and return their token ids in input order."""
        order = pc.sort_indices(words)
        sorted_words = words.take(order).cast(pa.large_string())
        word_iter = chain.from_iterable(
            sorted_words.slice(start, _WORDS_PER_BATCH).to_pylist()
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        ids, bounds = array("i"), array("i", [0])
        for path in self._model.segment(word_iter):
            ids.extend(path)
            bounds.append(len(ids))
        paths = pa.ListArray.from_arrays(np.asarray(bounds), np.asarray(ids))
        return paths.take(pc.sort_indices(order))

    def _merge_unknowns(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into a single id."""
        unknowns = np.flatnonzero(ids == self._model.unknown_id)
        repeats = np.setdiff1d(unknowns[1:][np.diff(unknowns) == 1], bounds)
        return np.delete(ids, repeats), bounds - np.searchsorted(repeats, bounds)


def _surface(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([parse_byte_piece(piece)])
    surface_by_kind = {
        NORMAL: piece.replace(WORD_BOUNDARY_MARKER, " "),
        UNKNOWN: _UNKNOWN_SURFACE,
    }
    return surface_by_kind.get(kind, "").encode()
