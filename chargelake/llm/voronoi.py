"""Per-task steps of a metric-space similarity join: pivot selection, Voronoi partitioning and the local join.

The Jaccard distance, 1 - intersection / union, satisfies the triangle inequality. If two sets are within the join
radius r of each other, each is at most 2r farther from the other's nearest pivot than from its own. It is therefore
enough to replicate a set to the higher-numbered cells whose pivot is within that bound. The sets replicated to a
cell form its window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SAMPLE_SIZE = 24
MAX_PIVOTS = 12

# A cell is split again only if it holds at most this fraction of its region and the bitmasks have two bits left.
MAX_CELL_SHARE = 0.8
MAX_LEVELS = 30

_LEAF_SIZE = 32
_MAX_REPLICATION = 1.5
_DISTANCE_TOLERANCE = 1e-9


class Cell(NamedTuple):
    """A Voronoi cell's members (including its window), their bitmasks, and whether each matches the pivot."""

    number: int
    members: np.ndarray
    masks: np.ndarray
    pivot: int | None
    linked: np.ndarray


class JaccardSpace:
    """Sets of shingle hashes, addressed by index and compared by Jaccard distance.

    Pairs already known to be connected are skipped unless ``find_all_pairs`` is set.
    """

    def __init__(
        self, sets: Sequence[bytes], threshold: Fraction, find_all_pairs: bool
    ) -> None:
        dict_encoded = pa.array(
            np.frombuffer(b"".join(sets), np.int64)
        ).dictionary_encode()
        self._sizes = np.array([len(shingles) // 8 for shingles in sets])
        self._sets = np.split(
            dict_encoded.indices.to_numpy(), np.cumsum(self._sizes[:-1])
        )
        self._marks = np.zeros(len(dict_encoded.dictionary), np.bool_)
        self._threshold = threshold
        self._radius = float(1 - threshold)
        self._every_link = find_all_pairs

    def measure(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's distance from ``query`` and whether it matches, tested with integer arithmetic."""
        sizes = self._sizes[candidates]
        self._marks[self._sets[query]] = True
        in_query = self._marks.take(
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        )
        self._marks[self._sets[query]] = False
        intersection = np.add.reduceat(
            in_query, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        union = sizes + self._sizes[query] - intersection
        return (
            1 - intersection / union,
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator,
        )

    def split(
        self, members: np.ndarray, masks: np.ndarray, sample: np.ndarray, level: int
    ) -> Iterator[Cell]:
        """Partition ``members`` around pivots from ``sample``. The same sample gives the same cells in any task.

        Cell 0 holds members far from every pivot, using a virtual pivot at a fixed distance from all sets.
        Members that are only in a cell's window share one new mask bit, and those that match its pivot share
        another, so a cluster of near-duplicates costs one comparison per member.
        """
        pivots, cell_radius = self._choose_pivots(sample)
        distances, matches = zip(*(self.measure(pivot, members) for pivot in pivots))
        is_primary, in_window = self._assign(np.array(distances), cell_radius)
        for cell_id, (pivot, is_match) in enumerate(
            zip([None, *pivots], [np.zeros(len(members), np.bool_), *matches])
        ):
            in_cell = is_primary[cell_id] | in_window[cell_id]
            bits = in_window[cell_id] + 2 * (is_match & (not self._every_link))
            yield Cell(
                cell_id,
                members[in_cell],
                (masks | bits << 2 * level)[in_cell],
                pivot,
                is_match[in_cell],
            )

    def join(
        self, masks: np.ndarray, copy_counts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's component root (lowest index) and the summed ``copy_counts`` of the matches found."""
        roots = np.arange(len(masks))
        match_counts = np.zeros(len(masks), np.int64)

        def merge_components(query: int, matches: np.ndarray) -> None:
            merged = np.zeros(len(roots), np.bool_)
            merged[roots[query]] = merged[roots[matches]] = True
            roots[merged[roots]] = merged.argmax()

        pending = [(np.arange(len(masks)), masks, level)]
        while pending:
            members, masks, level = pending.pop()
            if len(members) < 2 or np.bitwise_and.reduce(masks):
                continue
            if len(members) > _LEAF_SIZE and level < MAX_LEVELS:
                for cell in self.split(
                    members, masks, members[:: -(-len(members) // SAMPLE_SIZE)], level
                ):
                    if cell.pivot is not None:
                        merge_components(cell.pivot, cell.members[cell.linked])
                    has_shrunk = len(cell.members) <= MAX_CELL_SHARE * len(members)
                    pending.append(
                        (
                            cell.members,
                            cell.masks,
                            level + 1 if has_shrunk else MAX_LEVELS,
                        )
                    )
                continue
            for query, matches in self._leaf_links(members, masks, roots):
                merge_components(query, matches)
                match_counts[query] += copy_counts[matches].sum()
                match_counts[matches] += copy_counts[query]
        return roots, match_counts

    def _leaf_links(
        self, members: np.ndarray, masks: np.ndarray, roots: np.ndarray
    ) -> Iterator[tuple]:
        """Yield a leaf's matches in order of pivot distance, which differs by at most the radius for a matching pair."""
        distances, _ = self.measure(members[0], members)
        order = np.argsort(distances, kind="stable")
        members, masks, distances, sizes = (
            members[order],
            masks[order],
            distances[order],
            self._sizes[members[order]],
        )
        min_match_sizes = sizes * (1 - self._radius - _DISTANCE_TOLERANCE)
        ends = np.searchsorted(
            distances, distances + self._radius + _DISTANCE_TOLERANCE
        )
        for i in np.flatnonzero(ends > np.arange(1, len(ends) + 1)).tolist():
            query = members[i]
            search_range = slice(i + 1, ends[i])
            is_candidate = (masks[search_range] & masks[i] == 0) & (
                self._every_link | (roots[members[search_range]] != roots[query])
            )
            is_candidate &= (sizes[search_range] >= min_match_sizes[i]) & (
                sizes[i] >= min_match_sizes[search_range]
            )
            if (
                len(candidates := members[search_range][is_candidate])
                and (is_match := self.measure(query, candidates)[1]).any()
            ):
                yield query, candidates[is_match]

    def _choose_pivots(self, sample: np.ndarray) -> tuple[np.ndarray, float]:
        """Return central, well-separated pivots and their cell radius, dropping pivots to limit replication."""
        distances = np.array([self.measure(query, sample)[0] for query in sample])
        pivot_indices: list[int] = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (
                len(pivot_indices) < MAX_PIVOTS
                and (distances[candidate, pivot_indices] > 2 * self._radius).all()
            ):
                pivot_indices.append(candidate)
        while True:
            min_distances = np.delete(
                distances[pivot_indices].min(axis=0), pivot_indices
            )
            cell_radius = max(
                self._radius,
                float(np.median(min_distances)) if len(min_distances) else 0.0,
            )
            n_replicas = self._assign(distances[pivot_indices], cell_radius)[1].sum()
            if len(pivot_indices) == 1 or len(
                sample
            ) + n_replicas <= _MAX_REPLICATION * len(sample):
                return sample[pivot_indices], cell_radius
            pivot_indices.pop()

    def _assign(
        self, distances: np.ndarray, cell_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two boolean matrices indexed by cell and set: primary cell assignment and window membership."""
        distances = np.vstack([np.full(distances.shape[1], cell_radius), distances])
        cells = np.arange(len(distances))[:, None]
        primary_cell = distances.argmin(axis=0)
        return cells == primary_cell, (cells > primary_cell) & (
            distances <= distances.min(axis=0) + 2 * self._radius + _DISTANCE_TOLERANCE
        )
