"""Per-task suffix bucketing and radix sorting for substring deduplication.

A *window* is the first ``window`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash
over its substrings of a given length. Equal windows have equal anchors, and adjacent windows
usually do, so a whole run of suffixes can be shuffled to its bucket as one short piece of text.
"""

from collections.abc import Iterator, Sequence

import numpy as np

DIGIT_BYTES = 8
HASH_BATCH_SIZE = 2**15
POSITION_MASK = np.uint64(2**24 - 1)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_runs(data: bytes, window: int, anchor_length: int) -> Iterator[tuple]:
    """Yield (start, end, anchor, occurrences) for each run of windows sharing an anchor.

    ``data[start:end]`` contains exactly the run's windows and is shorter than three windows.
    ``occurrences`` is the number of distinct anchor positions in the run: 1 unless text repeats.
    """
    for offset in range(0, len(data) - window + 1, HASH_BATCH_SIZE):
        hashes = _window_hashes(
            data[offset : offset + HASH_BATCH_SIZE + window - 1], anchor_length
        )
        indexed_hashes = hashes & ~POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, window - anchor_length + 1)
        change_points = np.flatnonzero(_is_run_start(minimizers))
        anchors = hashes[minimizers[change_points] & POSITION_MASK].view(np.int64)
        run_starts = np.flatnonzero(
            _is_run_start(anchors) | _is_run_start(change_points // window)
        )
        byte_starts = (change_points[run_starts] + offset).tolist() + [
            offset + len(minimizers)
        ]
        bounds = run_starts.tolist() + [len(change_points)]
        for i, anchor in enumerate(anchors[run_starts].tolist()):
            yield byte_starts[i], byte_starts[i + 1] + window - 1, anchor, bounds[
                i + 1
            ] - bounds[i]


def repeated_ranges(
    pieces: Sequence[bytes],
    buckets: Sequence[int],
    piece_counts: Sequence[int],
    window: int,
) -> Iterator[tuple[int, int, int]]:
    """Return (piece index, start, end) for each byte range covered by repeated windows.

    Pieces in the same bucket must be adjacent. ``piece_counts`` gives how often each piece occurs.
    """
    lengths = np.array([len(piece) for piece in pieces])
    offsets = np.cumsum(lengths) - lengths
    piece_ids = np.repeat(np.arange(len(pieces)), lengths - window + 1)
    suffixes = np.arange(len(piece_ids)) + piece_ids * (window - 1)
    groups = np.cumsum(_is_run_start(np.array(buckets)))[piece_ids]

    is_repeated = np.zeros(lengths.sum() + 1, bool)
    is_repeated[find_tied_suffixes(b"".join(pieces), suffixes, groups, window)] = True
    is_repeated = is_repeated[suffixes] | (np.array(piece_counts) > 1)[piece_ids]

    run_starts = np.flatnonzero(_is_run_start(is_repeated) | _is_run_start(piece_ids))
    run_lengths = np.diff(run_starts, append=len(piece_ids))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    starts = suffixes[run_starts] - offsets[piece_ids[run_starts]]
    return zip(
        piece_ids[run_starts].tolist(),
        starts.tolist(),
        (starts + run_lengths + window - 1).tolist(),
    )


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort each group's suffixes on their first ``depth`` bytes and return those still tied.

    Each pass sorts every group by its next digit, most significant first, and splits it where the
    digit changes. Suffixes in singleton groups are unique and are dropped from later passes.
    The result is sorted, so equal windows are adjacent.
    """
    digit_at = np.ndarray(len(data), ">u8", data + bytes(DIGIT_BYTES), strides=(1,))
    suffixes = suffixes.copy()
    is_group_start = _is_run_start(groups)
    for offset in range(0, depth, DIGIT_BYTES):
        suffixes, is_group_start = _drop_singletons(suffixes, is_group_start)
        digits = digit_at[suffixes + offset] >> np.uint64(
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        groups = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[groups[_is_run_start(digits) & ~is_group_start]] = True
        unsorted = np.flatnonzero(needs_sort[groups])
        order = unsorted[np.lexsort((digits[unsorted], groups[unsorted]))]
        suffixes[unsorted] = suffixes[order]
        is_group_start[unsorted] |= _is_run_start(digits[order])
    return _drop_singletons(suffixes, is_group_start)[0]


def _drop_singletons(suffixes: np.ndarray, is_group_start: np.ndarray) -> tuple:
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[is_tied], is_group_start[is_tied]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _window_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring starting at each position."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step in _doubling_steps(length):
        mixed = hashes[:-step] * ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return hashes * ODD_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
