"""The task-local steps of suffix-array deduplication: minimizer bucketing and suffix sorting.

A *window* is the first ``length`` bytes of a suffix, and never crosses a text boundary.
"""

import numpy as np

# A sort key packs a suffix's first eight bytes, or in later rounds as many bucket pointers as fit.
_KEY_BITS = 64
_INITIAL_QGRAM_SIZE = 8

_BLOCK_WINDOWS = 2**15
_LONG_RUN = 2**10
# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Split the texts' windows into runs that share a *minimizer*, the q-gram with the lowest hash.

    Returns each run's text index, the byte range its windows cover, and the minimizer hash. Equal
    windows have equal minimizers. Runs are also split where their minimizer recurs, so a run with
    a unique minimizer cannot contain a repeated window.
    """
    num_windows = len(data) - length + 1
    split_points = np.sort(np.concatenate([bounds, bounds - length + 1]))
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for offset in range(0, num_windows, _BLOCK_WINDOWS):
        hashes = _hash_qgrams(data[offset : offset + _BLOCK_WINDOWS + length - 1], gram)
        min_hashes = _sliding_minimum(hashes, length - gram + 1)
        is_start = _mark_run_starts(min_hashes)
        low, high = np.searchsorted(split_points, [offset, offset + len(min_hashes)])
        is_start[split_points[low:high] - offset] = True

        repeats = (
            np.flatnonzero(
                (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_start[1:]
            )
            + 1
        )
        run_ids = np.searchsorted(np.flatnonzero(is_start), repeats)
        is_start[
            repeats[_mark_run_starts(run_ids) | _mark_run_starts(repeats // _LONG_RUN)]
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(local_starts + offset)
        minimizers.append(min_hashes[local_starts])

    run_starts = np.concatenate(starts)
    run_ends = np.append(run_starts, num_windows)[1:] + length - 1
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    in_bounds = run_ends <= bounds[rows + 1]
    runs = (
        rows,
        run_starts - bounds[rows],
        run_ends - bounds[rows],
        np.concatenate(minimizers).view(np.int64),
    )
    return tuple(column[in_bounds] for column in runs)


def find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of all repeated windows, using bucket-pointer refinement.

    Suffixes are first bucketed by their leading q-gram. A suffix's pointer is the position of its
    bucket in the suffix array. Each round sorts the unresolved buckets by the pointers at later
    offsets and updates the pointers, so the next round can compare prefixes several times as long.
    Singleton buckets are resolved; those still unresolved at depth ``length`` are the repeats.
    """
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    pointer_bits = max(len(data) - 1, 1).bit_length()
    pointers = np.zeros(len(data), np.uint64)
    # The first round, at depth one, uses the raw bytes as ranks instead of the pointers.
    ranks = data
    rank_bits = 8
    fan_out = _INITIAL_QGRAM_SIZE
    depth = 1
    suffixes = np.arange(len(data))
    while True:
        next_depth = min(depth * fan_out, length)
        suffixes = suffixes[remaining_bytes[suffixes] >= next_depth]
        keys = np.zeros(len(suffixes), np.uint64)
        for offset in range(0, next_depth, depth):
            keys <<= np.uint64(rank_bits)
            keys |= ranks[min(offset, next_depth - depth) :][suffixes]
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = _mark_run_starts(keys[order])
        shares_bucket = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        if next_depth == length:
            return np.sort(suffixes[shares_bucket])
        old_pointers = pointers[suffixes]
        pointers[suffixes] = (
            old_pointers
            + _latest(is_bucket_start)
            - _latest(_mark_run_starts(old_pointers))
        )
        suffixes = suffixes[shares_bucket]
        ranks = pointers
        rank_bits = pointer_bits
        fan_out = _KEY_BITS // pointer_bits
        depth = next_depth


def _hash_qgrams(data: np.ndarray, gram: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    for level, step in enumerate(_doubling_steps(gram)):
        mixed = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, level + 2, 2**64) | 3)
        hashes = np.add(mixed, hashes[step:], out=mixed)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a one-element range to ``width`` by repeated doubling."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _latest(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last set flag at or before each position."""
    return np.maximum.accumulate(np.arange(len(flags), dtype=np.uint64) * flags)
