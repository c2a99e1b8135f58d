"""Task-local candidate pruning: compare the sketches of lines that share a key to rule out dissimilar pairs.

The Hamming distance of two sketches never exceeds the number of unshared words, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from chargelake.llm.fuzzy_lines import LONG_LINE_MATCHES, PrefixFilter
from chargelake.llm.texts import (
    bounds_from_sizes,
    segment_ids,
    segment_positions,
    run_bounds,
)

POSTING_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("size", "<i4"),
        ("doc_id", "<i8"),
        ("line", "<i4"),
        ("sketch", "<u8", 3),
    ]
)
PAIR_SCHEMA = "first_id long, first_line int, doc_id long, line int, matches int"

# Keys with more lines than this are hot: all their lines become candidates and are compared later across many tasks.
MAX_KEY_LINES = 50_000

# Unrelated long lines differ in about 64 of 128 bits, which may pass the filter. Only lower distances are informative.
_DISCRIMINATIVE_BITS = 40
_MAX_UNCERTAIN_MATCHES = 8

_PAIRS_PER_BATCH = 1 << 15


def narrow_posting_dtype(**max_values: int) -> np.dtype:
    """Return :data:`POSTING_DTYPE` with the given fields narrowed to the smallest types that fit ``max_values``."""
    narrow_types = {
        name: np.min_scalar_type(~max_value) for name, max_value in max_values.items()
    }
    return np.dtype(
        [
            (name, narrow_types.get(name, POSTING_DTYPE[name]))
            for name in POSTING_DTYPE.names
        ]
    )


def find_pairs_by_key(
    chunks: Iterable[np.ndarray], prefix_filter: PrefixFilter
) -> Iterator[pa.RecordBatch]:
    """Yield :data:`PAIR_SCHEMA` batches from bounded-size chunks that together contain all postings of their keys."""
    postings = pivots = np.empty(0, POSTING_DTYPE)
    for chunk in chunks:
        postings = np.concatenate([postings, chunk]) if len(postings) else chunk
        for key in np.setdiff1d(_find_hot_keys(postings["key"]), pivots["key"]):
            hot_postings = postings[postings["key"] == key].astype(POSTING_DTYPE)
            pivots = np.append(
                pivots,
                hot_postings[
                    np.lexsort((hot_postings["line"], hot_postings["doc_id"]))[:1]
                ],
            )
        for i, key in enumerate(pivots["key"]):
            hot_postings = postings[postings["key"] == key].astype(POSTING_DTYPE)
            postings = postings[postings["key"] != key]
            yield _build_pair_batch(
                pivots.take(np.full(len(hot_postings), i)),
                hot_postings,
                LONG_LINE_MATCHES,
            )

    # Packing each key and its index into one integer and sorting is several times faster than argsort.
    packed_keys = np.sort(
        postings["key"].astype(np.int64) << 32 | np.arange(len(postings))
    )
    sizes = np.diff(run_bounds(packed_keys >> 32))
    if (sizes > 1).any():
        colliding = postings.take(
            packed_keys[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF
        ).astype(POSTING_DTYPE)
        yield from _compare_sketches(
            colliding, bounds_from_sizes(sizes[sizes > 1]), prefix_filter
        )


def _find_hot_keys(keys: np.ndarray) -> np.ndarray:
    """Return keys with more than :data:`MAX_KEY_LINES` postings. A low-byte histogram usually rules them out early."""
    if np.bincount(keys.astype(np.uint8)).max(initial=0) <= MAX_KEY_LINES:
        return keys[:0]
    keys, counts = np.unique(keys, return_counts=True)
    return keys[counts > MAX_KEY_LINES]


def _compare_sketches(
    postings: np.ndarray, bounds: np.ndarray, prefix_filter: PrefixFilter
) -> Iterator[pa.RecordBatch]:
    """Cluster each key's lines by sketch, and pair each line with the earliest line in its component.

    Lines close to the key's pivot are sorted last and need not be compared with each other. A pair of long lines with
    inconclusive sketches counts as one match, so it becomes a candidate only if the lines share enough other keys.
    """
    group_ids = segment_ids(bounds)
    matches_pivot = _Sketches(postings, prefix_filter).judge(
        np.arange(len(postings)), bounds[group_ids]
    )[1]
    matches_pivot[bounds[:-1]] = True
    order = np.argsort(2 * group_ids + matches_pivot, kind="stable")
    postings = postings.take(order)
    matches_pivot = matches_pivot[order]
    group_ends = bounds[group_ids + 1]
    sketches = _Sketches(postings, prefix_filter)
    is_long = prefix_filter.is_long(postings["size"])
    roots = np.where(matches_pivot, group_ends - 1, np.arange(len(postings)))
    uncertain_pairs = []

    for left, right in _pair_with_later_lines(
        np.flatnonzero(~matches_pivot), group_ends
    ):
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_candidate, is_close = sketches.judge(left, right)
        if is_candidate.any():
            pairs = np.stack([left[is_candidate], right[is_candidate]])
            uncertain = np.flatnonzero(
                ~is_close[is_candidate] & is_long[pairs].all(axis=0)
            )
            uncertain = uncertain[
                segment_positions(run_bounds(pairs[0, uncertain]))
                < _MAX_UNCERTAIN_MATCHES
            ]
            uncertain_pairs.append(pairs[:, uncertain])
            roots = _merge_components(roots, np.delete(pairs, uncertain, axis=1))

    linked = np.flatnonzero(np.bincount(roots)[roots] > 1)
    yield _build_pair_batch(
        postings.take(_earliest_in_component(postings, linked, roots)),
        postings.take(linked),
        LONG_LINE_MATCHES,
    )
    if uncertain_pairs:
        pairs = np.hstack(uncertain_pairs)
        pairs = pairs.compress(roots[pairs[0]] != roots[pairs[1]], axis=1)
        (left_id, right_id), (left_line, right_line) = (
            postings["doc_id"][pairs],
            postings["line"][pairs],
        )
        in_order = (left_id < right_id) | (left_id == right_id) & (
            left_line < right_line
        )
        yield _build_pair_batch(
            *postings.take(np.where(in_order, pairs, pairs[::-1])), 1
        )


def _pair_with_later_lines(
    indices: np.ndarray, group_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each line in ``indices`` with every later line that has the same key, in bounded-size batches."""
    n_later = group_ends[indices] - indices - 1
    split_points = run_bounds(np.cumsum(n_later) // _PAIRS_PER_BATCH)[1:-1]
    for chunk, counts in zip(
        np.split(indices, split_points), np.split(n_later, split_points)
    ):
        bounds = bounds_from_sizes(counts)
        yield np.repeat(chunk, counts), np.repeat(
            chunk + 1 - bounds[:-1], counts
        ) + np.arange(bounds[-1])


def _earliest_in_component(
    postings: np.ndarray, members: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """For each of ``members``, return the member of its component with the lowest (``doc_id``, ``line``)."""
    earliest = members
    for name in ("doc_id", "line"):
        values = postings[name][earliest].astype(np.int64)
        min_values = np.full(len(postings), np.iinfo(np.int64).max)
        np.minimum.at(min_values, roots[earliest], values)
        earliest = earliest[values == min_values[roots[earliest]]]
    earliest_by_root = np.zeros(len(postings), np.int64)
    earliest_by_root[roots[earliest]] = earliest
    return earliest_by_root[roots[members]]


class _Sketches:
    """Line sizes and sketches, addressed by posting index."""

    def __init__(self, postings: np.ndarray, prefix_filter: PrefixFilter) -> None:
        self._sizes = postings["size"].copy()
        self._bits = postings["sketch"].T.copy()
        self._prefixes = prefix_filter

    def judge(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: pairs that may be similar, and the subset whose sketches are closer than chance."""
        first, second, third = (
            np.bitwise_count(bits[left] ^ bits[right]) for bits in self._bits
        )
        distance = np.maximum(first + second, third)
        is_candidate = distance <= self._prefixes.most_unshared(
            self._sizes[left], self._sizes[right]
        )
        return is_candidate, is_candidate & (distance <= _DISCRIMINATIVE_BITS)


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (
        edges := roots[edges].compress(roots[edges[0]] != roots[edges[1]], axis=1)
    ).size:
        np.maximum.at(roots, np.minimum(*edges), np.maximum(*edges))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def _build_pair_batch(
    left: np.ndarray, right: np.ndarray, n_matches: int
) -> pa.RecordBatch:
    is_distinct = (left["doc_id"] != right["doc_id"]) | (left["line"] != right["line"])
    columns = [
        side[name][is_distinct] for side in (left, right) for name in ("doc_id", "line")
    ]
    names = [column.split()[0] for column in PAIR_SCHEMA.split(",")]
    return pa.record_batch(
        [*columns, np.full(is_distinct.sum(), n_matches, np.int32)], names=names
    )
