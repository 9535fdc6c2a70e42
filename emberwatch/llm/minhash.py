"""Shingle sets and their one-permutation MinHash signatures, computed inside a task."""

from hashlib import shake_128

import numpy as np
from xxhash import xxh3_64_intdigest

BINS = 256
MAX_MISS_RATE = 1e-4

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of ``words`` words.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A shorter text yields a
    single shingle, and a text without words yields none.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    shingles = np.sort(
        _combine_hashes([hashes[offset : offset + count] for offset in range(width)])
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def band_width(similarity: float) -> int:
    """Return the widest LSH band whose miss rate at this similarity is within ``MAX_MISS_RATE``."""
    miss_rates = {
        width: (1 - similarity**width) ** (BINS // width)
        for width in range(1, BINS + 1)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= MAX_MISS_RATE),
        default=1,
    )


def probe_orders() -> np.ndarray:
    """Return each bin's fixed random probe sequence, used to fill the bin when it is empty."""
    random_values = np.frombuffer(
        shake_128(b"probe orders").digest(8 * BINS * BINS), "<u8"
    )
    return np.argsort(random_values.reshape(BINS, BINS), axis=1)


def signatures(sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """Compute one signature of ``BINS`` hashes per set; an empty set gets all zeros.

    The shingle hash acts as the single permutation. Its range is split into bins, and each bin
    keeps its minimum hash. An empty bin copies the first filled bin in its probe sequence. This is
    optimal densification: the probability that two signatures agree in a given bin is exactly the
    sets' Jaccard similarity.
    """
    values = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for row, hashes in enumerate(sets):
        bins = (hashes // np.uint64(2**64 // BINS)).astype(np.intp)
        min_indices = np.flatnonzero(np.diff(bins, prepend=-1))
        values[row, bins[min_indices]], filled[row, bins[min_indices]] = (
            hashes[min_indices],
            True,
        )

    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempts = iter(probes.T)
    while len(rows):
        source_bins = next(attempts)[bins]
        found = filled[rows, source_bins]
        values[rows[found], bins[found]] = values[rows[found], source_bins[found]]
        rows, bins = rows[~found], bins[~found]
    return values


def band_buckets(signature_matrix: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH bucket per signature and band by hashing the band's index and bins."""
    num_bands = BINS // width
    band_indices = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(signature_matrix), num_bands)
    )
    bin_values = [
        signature_matrix[:, offset : num_bands * width : width]
        for offset in range(width)
    ]
    return _combine_hashes([band_indices, *bin_values]).view(np.int64)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes element-wise into an order-dependent hash."""
    combined = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        combined += part
        combined *= np.uint64(_HASH_MULTIPLIERS[0])
        combined ^= combined >> np.uint64(31)
    return combined * np.uint64(_HASH_MULTIPLIERS[1])
