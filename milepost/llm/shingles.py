"""Word shingling, Order MinHash sketches, and edit distance between shingle sequences."""

from string import punctuation

import numpy as np
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Number of hash values held in memory at once while sketching a text.
SKETCH_CELLS = 2**20
STRIP_COLUMNS = 128
PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` lowercased words, in order. A shorter text is one shingle."""
    lowered = text.lower().encode()
    words = lowered.translate(PUNCTUATION_TO_SPACE).split() or lowered.split()
    hashes = np.zeros(max(len(words), width), np.uint64)
    hashes[: len(words)] = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = len(hashes) - width + 1
    return _combine_hashes(
        [hashes[shift : shift + n_shingles] for shift in range(width)]
    )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Rehash repeated shingles with their occurrence number, so that a set preserves counts."""
    order = np.argsort(shingles)
    if not (is_duplicate := shingles[order[1:]] == shingles[order[:-1]]).any():
        return shingles
    positions = np.arange(len(shingles))
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, is_duplicate), 0, positions)
    )
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = positions - run_starts
    return np.where(occurrence > 0, _combine_hashes([shingles, occurrence]), shingles)


def permutation_seeds(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 64-bit hashes."""
    return _combine_hashes(
        [np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64]
    ) | np.uint64(1)


def order_minhash(shingles: np.ndarray, seeds: np.ndarray, n_minima: int) -> np.ndarray:
    """For each seed, hash the ``n_minima`` lowest-ranked labelled shingles in text order."""
    labelled = label_occurrences(shingles)
    positions = np.empty((len(seeds), min(n_minima, len(labelled))), np.int64)
    batch_size = max(SKETCH_CELLS // len(labelled), 1)
    for start in range(0, len(seeds), batch_size):
        ranks = seeds[start : start + batch_size, None] * labelled
        row_indices = np.arange(len(ranks))
        for min_positions in positions[start : start + batch_size].T:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[row_indices, min_positions] = 2**64 - 1
    positions.sort(axis=1)
    return _combine_hashes([seeds, *labelled[positions.T]]).view(np.int64)


def banded_edit_distance(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise some value above ``band``.

    Only the diagonals within the band are computed, one strip of columns at a time. Each column of
    the DP matrix is stored as two bit vectors, ``vp`` and ``vn``, that mark its positive and
    negative vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching",
    1999).
    """
    if len(a) < len(b):
        a, b = b, a
    length_diff = len(a) - len(b)
    if length_diff > band or not len(b):
        return length_diff
    slack = (band - length_diff) // 2
    top = bottom = top_score = vp = vn = 0
    for left in range(0, len(b), STRIP_COLUMNS):
        strip = b[left : left + STRIP_COLUMNS]
        n_dropped = max(left - slack, 0) - top
        dropped_mask = (1 << n_dropped) - 1
        top_score += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        top += n_dropped
        overlap_mask = (1 << (bottom - top)) - 1
        bottom = min(left + len(strip) + length_diff + slack, len(a))
        band_mask = (1 << (bottom - top)) - 1
        vp = (vp >> n_dropped) | (band_mask ^ overlap_mask)
        vn = vn >> n_dropped
        matches = np.packbits(
            strip[:, None] == a[top:bottom], axis=1, bitorder="little"
        )
        match_bytes = matches.tobytes()
        stride = matches.shape[1]
        for start in range(0, len(match_bytes), stride):
            eq = int.from_bytes(match_bytes[start : start + stride], "little")
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ~(d0 | hp)) & band_mask
            vn = d0 & hp & band_mask
    return top_score + vp.bit_count() - vn.bit_count()


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into well-mixed hashes that depend on the array order."""
    value = parts[0]
    for part in parts[1:]:
        value = value * GOLDEN_RATIO_64 + part
    value = (value ^ (value >> 30)) * MIX_MULTIPLIERS[0]
    value = (value ^ (value >> 27)) * MIX_MULTIPLIERS[1]
    return value ^ (value >> 31)
