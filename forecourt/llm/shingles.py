"""Word shingling, MinHash signatures, and exact comparison of shingle sets."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles in a UTF-8 text.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than
    ``width`` words yields one shingle, and a text without words yields none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    num_shingles = max(len(words) - width, 0) + 1
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles *= _GOLDEN_RATIO_64
        shingles += hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a pseudo-random permutation of the shingles."""
    return np.random.default_rng(0).integers(
        2**32, size=count, dtype=np.uint32
    ) | np.uint32(1)


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a 16-bit MinHash value of the shingle set for each permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(
            minima, (values[start : start + 256] * multipliers).min(axis=0), out=minima
        )
    return (minima * _GOLDEN_RATIO_64 >> np.uint64(48)).astype(np.uint16)


def is_similar(overlap, left_size, right_size, threshold: float):
    """Check whether two sets sharing ``overlap`` elements meet the Jaccard similarity threshold."""
    return overlap >= threshold * (left_size + right_size - overlap) - 1e-9


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by matrix multiplication.

    If ``left`` is ``right``, the diagonal is not meaningful.
    """
    left_shingles, left_set_ids = _sort_by_shingle(left)
    if left is right:
        right_shingles = left_shingles
        right_set_ids = left_set_ids
        common = np.unique(left_shingles[1:][left_shingles[1:] == left_shingles[:-1]])
    else:
        right_shingles, right_set_ids = _sort_by_shingle(right)
        common = np.intersect1d(left_shingles, right_shingles)

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _SHINGLES_PER_BATCH):
        columns = common[start : start + _SHINGLES_PER_BATCH]
        left_matrix = _membership_matrix(
            left_shingles, left_set_ids, len(left), columns
        )
        overlaps += (
            left_matrix
            @ _membership_matrix(right_shingles, right_set_ids, len(right), columns).T
        )
    return overlaps


def _sort_by_shingle(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate([np.empty(0, np.uint64), *sets])
    order = np.argsort(shingles)
    return (
        shingles[order],
        np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order],
    )


def _membership_matrix(
    shingles: np.ndarray, set_ids: np.ndarray, num_sets: int, columns: np.ndarray
) -> np.ndarray:
    span = slice(
        shingles.searchsorted(columns[0]), shingles.searchsorted(columns[-1], "right")
    )
    col_indices = columns.searchsorted(shingles[span])
    is_match = columns[col_indices] == shingles[span]
    matrix = np.zeros((num_sets, len(columns)), np.float32)
    matrix[set_ids[span][is_match], col_indices[is_match]] = 1
    return matrix
