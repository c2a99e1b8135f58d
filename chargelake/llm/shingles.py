"""Word shingle sets and partition signatures. Any two similar sets share at least one signature."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargelake.llm.texts import (
    ROLLING_HASH_BASE,
    bounds_from_sizes,
    segment_ids,
    segment_positions,
    splitmix64,
    segment_sums,
    split_words,
)


def build_shingle_sets(
    texts: pa.LargeStringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the bounds of each text's hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    positions = segment_positions(words.bounds)
    n_remaining = np.repeat(n_words, n_words) - positions
    padded = np.concatenate([words.hashes(), np.zeros(shingle_words, np.uint64)])
    rolling_hashes = np.zeros(len(positions), np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= ROLLING_HASH_BASE
        rolling_hashes += padded[offset : offset + len(positions)] * (
            n_remaining > offset
        )
    is_start = (n_remaining >= shingle_words) | (positions == 0)
    hashes = splitmix64(rolling_hashes[is_start])
    bounds = bounds_from_sizes(segment_sums(is_start, words.bounds))

    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, np.bool_)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], bounds_from_sizes(segment_sums(is_first[:-1], bounds))


def compute_partition_signatures(
    hashes: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, dict]:
    """Partition each set by hash range and compute a signature for each partition.

    Two sets whose similarity reaches ``threshold`` differ in few shingles, and so in few partitions. There are more
    partitions than can differ, so each set can drop its last ``spare`` signatures, under any global ordering, and the
    two still share one. The partition count depends on the size class, and a pair is matched in the class of its
    smaller set. Each set therefore gets a row for its own class (``is_own``), and one for the class below if that
    class could contain a similar set.

    Returns the set index of each row, and the columns ``is_own``, ``spare`` and ``signatures``.
    """
    sizes = np.diff(bounds)
    class_limits = _size_class_upper_bounds(int(sizes.max()), threshold)
    size_class = np.searchsorted(class_limits, sizes)
    probes_lower = (
        np.searchsorted(
            class_limits, -(-sizes * threshold.numerator // threshold.denominator)
        )
        < size_class
    )
    probe_ids = np.flatnonzero(probes_lower)
    set_ids = np.concatenate([np.arange(len(sizes)), probe_ids])
    max_size = class_limits[np.concatenate([size_class, size_class[probe_ids] - 1])]
    set_size = sizes[set_ids]

    n_partitions = (_max_symmetric_difference(max_size, threshold) * 5 // 4 + 8) * (
        set_size > 0
    )
    partition_bounds = bounds_from_sizes(n_partitions)
    row_hashes = np.concatenate([hashes, hashes[np.repeat(probes_lower, sizes)]])
    partition_ids = (row_hashes >> np.uint64(32)).view(np.int64) * np.repeat(
        n_partitions, set_size
    ) >> 32
    signatures = splitmix64(
        (max_size[segment_ids(partition_bounds)] << 32)
        + segment_positions(partition_bounds)
    )
    np.add.at(
        signatures,
        np.repeat(partition_bounds[:-1], set_size) + partition_ids,
        row_hashes,
    )
    return set_ids, {
        "is_own": np.arange(len(set_ids)) < len(sizes),
        "spare": n_partitions
        - _max_symmetric_difference(np.minimum(set_size, max_size), threshold)
        - 1,
        "signatures": pa.ListArray.from_arrays(
            partition_bounds.astype(np.int32), signatures.view(np.int64)
        ),
    }


def _max_symmetric_difference(
    smaller_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _size_class_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each class. Similar sets always fall in the same or adjacent classes."""
    growth = max(1 / threshold**2, Fraction(5, 4))
    upper_bounds = [4]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
    return np.array(upper_bounds)
