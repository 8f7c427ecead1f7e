"""Feature hashing of text for linear models.

Tokens are never materialised as substrings. A string's hash is the sum of its code points, each
weighted by a random per-position multiplier, so one prefix sum gives every token and stem hash.
"""

import numpy as np
from xxhash import xxh64_intdigest

STEM_LENGTHS = (3, 4, 5, 6, 7)
REPETITION_LEVELS = 10

_MAX_POSITIONS = 256
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"", seed) | 1 for seed in range(_MAX_POSITIONS + 3)], np.uint64
)
_STEM, _PAIR, _LEVEL = _HASH_MULTIPLIERS[_MAX_POSITIONS:]
_WHITE_SPACE = 2


def hashed_features(content: str, n_features: int) -> np.ndarray:
    """Return the sorted, distinct feature indices in ``[0, n_features)``. Blank text has none.

    Features are the lowercased tokens (runs of alphanumeric or of other non-whitespace
    characters); the stems (prefixes) of longer tokens, which let the model generalise to unseen
    word forms; and an indicator for each level of bigram repetition that the text reaches.
    """
    tokens, stems = _tokens_and_stems(content.lower())
    bigrams = tokens[:-1] * _PAIR + tokens[1:]
    n_repeats = len(bigrams) - len(_distinct(bigrams))
    n_levels = REPETITION_LEVELS * n_repeats // max(len(tokens), 1)
    levels = np.arange(1, n_levels + 1, dtype=np.uint64) * _LEVEL
    # Only the high bits of these hashes are well mixed.
    hashes = (np.concatenate([tokens, *stems, levels]) >> 32).astype(np.uint32)
    return _distinct(hashes % n_features).astype(np.int32)


def _tokens_and_stems(content: str) -> tuple[np.ndarray, list[np.ndarray]]:
    code_points = np.frombuffer(content.encode("utf-32-le"), "<u4")
    chars = code_points.view("<U1")
    char_classes = np.strings.isalnum(chars) + np.strings.isspace(chars) * np.int8(
        _WHITE_SPACE
    )
    boundaries = np.flatnonzero(
        np.diff(char_classes, prepend=np.int8(-1), append=np.int8(-1))
    )
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)

    offsets = np.arange(len(code_points)) - np.repeat(starts, lengths)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        _HASH_MULTIPLIERS[offsets & (_MAX_POSITIONS - 1)] * code_points,
        out=prefix_sums[1:],
    )

    is_token = char_classes[starts] != _WHITE_SPACE
    starts = starts[is_token]
    lengths = lengths[is_token]
    stems = []
    for length in STEM_LENGTHS:
        stem_starts = starts[lengths > length]
        stems.append(
            prefix_sums[stem_starts + length] - prefix_sums[stem_starts] + _STEM
        )
    return prefix_sums[starts + lengths] - prefix_sums[starts], stems


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. ``np.unique`` is several times slower on a few hundred values."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
