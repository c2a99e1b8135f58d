"""Line normalisation, prefix-filter blocking keys and edit similarity for fuzzy line matching."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from operator import ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargelake.llm.texts import (
    ROLLING_HASH_BASE,
    binary_slices,
    bounds_from_sizes,
    hash_words,
    segment_ids,
    segment_positions,
    splitmix64,
    segment_digests,
)

_NGRAM_SIZE = 3
_MAX_LEVEL = 31
_BAG_BINS = 256

# The frequency table holds word counts in its first half and n-gram counts in its second.
_SLOT_BITS = 20
N_SLOTS = 2 << _SLOT_BITS

# Similar lines with at least this many words share several keys, which rarely happens by chance.
_LONG_LINE_WORDS = 80
LONG_LINE_MATCHES = 6

# A key packs a 7-bit frequency level and a 49-bit hash. The top 8 bits identify the line within its sort batch.
_HASH_BITS = 49
_KEY_BITS = 56
_LINES_PER_BATCH = 1 << 64 - _KEY_BITS

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"


class TokenizedLines(NamedTuple):
    """The source text index, line number and word hashes of each line that contains at least one word."""

    texts: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def digests(self) -> pa.LargeBinaryArray:
        """Return a 128-bit digest per line, equal for lines with the same words in the same order."""
        return segment_digests(
            splitmix64(
                self.hashes
                + segment_positions(self.bounds).view(np.uint64) * ROLLING_HASH_BASE
            ),
            self.bounds,
        )

    def words(self) -> pa.LargeBinaryArray:
        """Return the word hashes of each line as bytes."""
        return binary_slices(self.hashes, self.bounds)

    def codes(self) -> pa.LargeBinaryArray:
        """Encode each line with two bytes per word. Hash collisions can raise similarity but never lower it."""
        return binary_slices(self.hashes.astype(np.uint16), self.bounds)

    def sketches(self) -> np.ndarray:
        """Return a 128-bit and a 64-bit XOR sketch per line, as three integers. A word flips one bit per sketch."""
        wide_bits, narrow_bits = (
            np.uint64(1) << (self.hashes >> np.uint64(shift) & np.uint64(63))
            for shift in (1, 7)
        )
        first_half_bits = wide_bits * (self.hashes & np.uint64(1))
        xor_masks = first_half_bits, wide_bits ^ first_half_bits, narrow_bits
        return np.column_stack(
            [np.bitwise_xor.reduceat(masks, self.bounds[:-1]) for masks in xor_masks]
        )


def normalise_lines(texts: pa.LargeStringArray) -> TokenizedLines:
    """Split texts on line feeds and tokenize each line into lowercase alphanumeric words."""
    lines = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "), "\n"
    )
    hashes, word_bounds = hash_words(lines.flatten(), _ASCII_SEPARATORS)
    non_empty = np.flatnonzero(np.diff(word_bounds))
    line_bounds = lines.offsets.to_numpy()
    bounds = np.append(word_bounds[non_empty], word_bounds[-1])
    return TokenizedLines(
        segment_ids(line_bounds)[non_empty],
        segment_positions(line_bounds)[non_empty],
        hashes,
        bounds,
    )


def decode_lines(
    doc_ids: np.ndarray, line_numbers: np.ndarray, sizes: np.ndarray, codes: np.ndarray
) -> TokenizedLines:
    """Build tokenized lines from the compact encoding produced by :meth:`TokenizedLines.codes`."""
    return TokenizedLines(
        doc_ids, line_numbers, splitmix64(codes), bounds_from_sizes(sizes)
    )


class PrefixFilter:
    """Generates blocking keys such that any two distinct lines that meet ``min_similarity`` share a key.

    Lines are padded at both ends and split into word trigrams. One edit changes at most three of them. Under any
    fixed global ordering, the first n-gram shared by two similar lines is therefore among the first 3 * edits + 1 of
    each, and this prefix provides the keys (Chaudhuri, Ganti and Kaushik, 2006). Below a similarity of 2/3, edits
    could change every trigram in a line, so shorter n-grams are used.

    Rare n-grams sort first, so unrelated lines rarely share a key. The frequency estimates affect only the number
    of false-positive candidates.
    """

    def __init__(self, min_similarity: float) -> None:
        if not 0 < min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        self._min_similarity = min_similarity
        self._width = max(
            width
            for width in range(1, _NGRAM_SIZE + 1)
            if width * (1 - min_similarity) <= 1
        )
        self._word_levels, self._gram_levels = np.zeros((2, 1 << _SLOT_BITS), np.uint8)

    def tally(self, lines: TokenizedLines) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequency table slot and count increment for every word and n-gram in ``lines``."""
        ngrams = self._grams(self._windows(lines.hashes, lines.bounds, 0))
        slots = np.concatenate(
            [_hash_slots(lines.hashes), _hash_slots(ngrams) + N_SLOTS // 2]
        )
        return slots, np.ones(len(slots), np.uint32)

    def learn(self, slots: np.ndarray, counts: np.ndarray) -> None:
        """Fit frequency levels to the corpus counts. Keys generated before and after this call are incompatible.

        Rare n-grams fill all slots about evenly, so an n-gram is frequent only if its slot is well above the median.
        """
        word_counts, ngram_counts = np.bincount(slots, counts, N_SLOTS).reshape(2, -1)
        baseline = np.median(ngram_counts)
        frequencies = np.stack(
            [
                word_counts,
                np.where(ngram_counts > 2 * baseline + 8, ngram_counts - baseline, 0),
            ]
        )
        self._word_levels, self._gram_levels = np.log2(
            frequencies.clip(1, 1 << _MAX_LEVEL)
        ).astype(np.uint8)

    def keys(self, lines: TokenizedLines) -> pa.ListArray:
        """Return the blocking keys of each line. Lines too short to match a different line get no keys."""
        sizes = np.diff(lines.bounds)
        bounds = bounds_from_sizes(sizes + self._width - 1)
        line_ids = segment_ids(bounds)
        ranked = self._ranks(lines) | line_ids.view(np.uint64) << np.uint64(_KEY_BITS)
        for batch in np.split(ranked, bounds[_LINES_PER_BATCH::_LINES_PER_BATCH]):
            batch.sort()
        n_keys = np.minimum(
            self._n_keys(sizes) + (LONG_LINE_MATCHES - 1) * self.is_long(sizes),
            np.diff(bounds),
        )
        offsets = bounds_from_sizes(n_keys)
        prefixes = ranked[np.repeat(bounds[:-1], n_keys) + segment_positions(offsets)]

        # Give each occurrence of a repeated n-gram its own key, so that every shared occurrence counts as a match.
        is_run_start = np.ones(len(prefixes) + 1, np.bool_)
        is_run_start[1:-1] = prefixes[1:] != prefixes[:-1]
        is_run_start[offsets] = True
        occurrence = segment_positions(np.flatnonzero(is_run_start)).view(np.uint64)
        keys = splitmix64(
            (prefixes & np.uint64((1 << _KEY_BITS) - 1))
            + occurrence * ROLLING_HASH_BASE
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys.view(np.int64))

    def is_long(self, sizes: np.ndarray) -> np.ndarray:
        """Flag lines long enough to share :data:`LONG_LINE_MATCHES` keys with any similar line that is also long."""
        return (sizes >= _LONG_LINE_WORDS) & (
            self._n_keys(sizes) + LONG_LINE_MATCHES <= sizes + self._width
        )

    def most_unshared(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar lines, in words, or -1 if sizes differ too much."""
        max_edits = _max_edit_distance(
            np.maximum(sizes, other_sizes), self._min_similarity
        ).astype(np.int32)
        size_diff = np.abs(sizes - other_sizes)
        return np.where(size_diff <= max_edits, 2 * max_edits - size_diff, -1)

    def _n_keys(self, sizes: np.ndarray) -> np.ndarray:
        """Return each line's prefix length: one more than the number of its n-grams that a similar line can lack.

        A longer match may allow more edits, but each extra word is an insertion, which changes one fewer n-gram.
        Once the length difference reaches the n-gram width, that outweighs the additional edits.
        """
        n_keys = np.zeros_like(sizes)
        for n_extra in range(self._width + 1):
            max_edits = _max_edit_distance(
                sizes + n_extra, self._min_similarity
            ).astype(np.int64)
            n_keys = np.maximum(
                n_keys,
                (max_edits >= max(n_extra, 1))
                * (self._width * max_edits - n_extra + 1),
            )
        return n_keys

    def _ranks(self, lines: TokenizedLines) -> np.ndarray:
        """Return a sort key per n-gram. Known frequent n-grams sort last; the rest sort by word frequency."""
        ngrams = self._grams(self._windows(lines.hashes, lines.bounds, 0))
        word_level_sum = sum(
            self._windows(
                self._word_levels[_hash_slots(lines.hashes)], lines.bounds, _MAX_LEVEL
            )
        )
        ngram_level = self._gram_levels[_hash_slots(ngrams)]
        freq_level = np.where(
            ngram_level > 0, ngram_level + _NGRAM_SIZE * _MAX_LEVEL, word_level_sum
        ).astype(np.uint64)
        return freq_level << np.uint64(_HASH_BITS) | ngrams >> np.uint64(
            64 - _HASH_BITS
        )

    def _windows(
        self, values: np.ndarray, bounds: np.ndarray, padding: int
    ) -> list[np.ndarray]:
        """Pad the per-word values of each line and return one shifted view per position in the n-gram."""
        padded = np.insert(values, np.repeat(bounds, self._width - 1), padding)
        return [
            padded[shift : len(padded) - self._width + 1 + shift]
            for shift in range(self._width)
        ]

    @staticmethod
    def _grams(windows: list[np.ndarray]) -> np.ndarray:
        return splitmix64(
            reduce(lambda acc, word_hash: acc * ROLLING_HASH_BASE + word_hash, windows)
        )


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _max_edit_distance(
    n_words: int | np.ndarray, min_similarity: float
) -> float | np.ndarray:
    return n_words * (1 - min_similarity) + 1e-9


def find_match_candidates(
    lines: Sequence[bytes], min_similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each line index after the first, with the earlier lines that pass a bag-of-words overlap filter.

    ``lines`` comes from :meth:`TokenizedLines.words`. Candidates that exceed the required overlap by the most come
    first, since a single match makes it unnecessary to check the rest of that candidate's group.
    """
    bags = np.array(
        [
            np.bincount(np.frombuffer(line, np.int64) % _BAG_BINS, minlength=_BAG_BINS)
            for line in lines
        ]
    )
    bags, sizes = bags.astype(np.int32), bags.sum(axis=1)
    min_overlap = sizes - _max_edit_distance(sizes, min_similarity)
    for index in range(1, len(lines)):
        overlap = np.minimum(bags[:index], bags[index]).sum(axis=1, dtype=np.int32)
        deficit = np.maximum(min_overlap[:index], min_overlap[index]) - overlap
        candidates = np.flatnonzero(deficit <= 0)
        yield index, candidates[deficit[candidates].argsort()]


def are_similar(
    left: Sequence[Hashable], right: Sequence[Hashable], min_similarity: float
) -> bool:
    """Return whether 1 - edit distance / length of the longer sequence is at least ``min_similarity``."""
    max_edits = int(_max_edit_distance(max(len(left), len(right)), min_similarity))
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _trim_common_affixes(left, right)
    if sum(map(ne, left, right)) + abs(len(left) - len(right)) <= max_edits:
        return True
    return (
        len(set(left).difference(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def _trim_common_affixes(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> tuple[list, list]:
    """Strip the common prefix and suffix, which preserves edit distance. The longer sequence is returned first."""
    shorter, longer = sorted((left, right), key=len)
    n_prefix = bisect_left(
        range(len(shorter)), True, key=lambda i: shorter[: i + 1] != longer[: i + 1]
    )
    n_suffix = bisect_left(
        range(len(shorter) - n_prefix),
        True,
        key=lambda i: shorter[-i - 1 :] != longer[-i - 1 :],
    )
    return list(longer[n_prefix : len(longer) - n_suffix]), list(
        shorter[n_prefix : len(shorter) - n_suffix]
    )


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Compute the Levenshtein distance one matrix column at a time with the bit-vector algorithm of Myers (1999).

    ``vp`` and ``vn`` mark positive and negative vertical deltas, ``hp`` positive horizontal deltas, and ``d0`` zero
    diagonal deltas.
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for position, item in enumerate(left):
        match_masks[item] |= 1 << position
    column_mask = (1 << len(left)) - 1
    vp, vn = column_mask, 0
    for item in right:
        match_or_vn = match_masks[item] | vn
        d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
        hp = (vn | (d0 | vp) ^ column_mask) << 1 | 1
        vp = ((vp & d0) << 1 | (d0 | hp) ^ column_mask) & column_mask
        vn = hp & d0 & column_mask
    return len(right) + vp.bit_count() - vn.bit_count()
