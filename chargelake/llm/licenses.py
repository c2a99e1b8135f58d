"""Fuzzy matching of short license notices, tolerant of misspelled or corrupted text."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chargelake.llm.texts import map_texts


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum character edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Standard names and opening phrases of common licenses. Short phrases that resemble others must match exactly.
NOTICES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("apache", "apache software license", 2),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("gpl", "gnu gpl", 0),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 3),
    LicenseNotice("epl", "eclipse public license", 3),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc", "creative commons", 2),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _ASCII_SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_ASCII_SEPARATORS),
)
_RESULT_SCHEMA = "n_words long, notices array<struct<label string, phrase string, start long, end long, word long, edits int>>"


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Find all word-aligned spans of each text that are within ``max_edits`` of a notice's phrase.

    Words are runs of ASCII letters, digits and non-ASCII characters; ASCII case and separators are ignored. A phrase
    that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. A single
    Aho-Corasick pass finds all seeds, and fuzzy matching runs only on the window around each hit.

    Returns ``doc_id``, ``n_words`` and ``notices``, in text order: ``label``, ``phrase``, ``start`` and ``end`` (code
    point offsets in the original text, end exclusive), the index of the first ``word`` and the number of ``edits``.
    Overlapping matches of the same notice resolve to the one with the fewest edits, then the earliest.

    Emits one row per input row, including duplicates and rows with a null id. Null text is treated as empty.
    """
    notices = [
        notice._replace(
            phrase=" ".join(_normalise_text(notice.phrase.encode()).split())
        )
        for notice in notices
    ]
    if not notices or not all(
        0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "give at least one notice, each with fewer edits than characters"
        )

    def scan_texts(
        texts: pa.LargeStringArray, matcher: _NoticeMatcher
    ) -> dict[str, Sequence]:
        n_words, matches = zip(
            *map(matcher.scan, texts.view(pa.large_binary()).to_pylist())
        )
        return {"n_words": n_words, "notices": matches}

    return map_texts(
        docs.select("doc_id", "text"),
        scan_texts,
        _RESULT_SCHEMA,
        prepare=lambda: _NoticeMatcher(notices),
    )


def _normalise_text(text: bytes) -> str:
    return text.translate(_NORMALISATION_TABLE).decode(errors="replace")


class _NoticeMatcher:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._patterns = {
            notice: regex.compile(
                rf" ((?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}}) ",
                regex.BESTMATCH,
            )
            for notice in notices
        }
        seed_index = defaultdict(list)
        for notice in notices:
            padded, n_seeds = f" {notice.phrase} ", notice.max_edits + 1
            bounds = [len(padded) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(bounds, bounds[1:]):
                seed_index[padded[start:end]].append((notice, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the notice matches for a text."""
        words = text.translate(_NORMALISATION_TABLE).split()
        normalised = f" {b' '.join(words).decode(errors='replace')} "
        matches = sorted(self._matches(normalised))
        spans = (
            [word.span() for word in regex.finditer("[^ ]+", _normalise_text(text))]
            if matches
            else []
        )
        results, first_word, cursor = [], -1, 0
        for start, end, edits, notice in matches:
            first_word = first_word + normalised.count(" ", cursor, start + 1)
            cursor = start + 1
            last_word = first_word + normalised.count(" ", cursor, end - 1)
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    spans[first_word][0],
                    spans[last_word][1],
                    first_word,
                    edits,
                )
            )
        return len(words), results

    def _matches(self, text: str) -> Iterator[tuple[int, int, int, LicenseNotice]]:
        candidates = {
            (notice, pos - offset)
            for pos, entries in self._seeds.iter(text)
            for notice, offset in entries
        }
        verified = set()
        for notice, pos in candidates:
            start = max(0, pos - notice.max_edits)
            if match := self._patterns[notice].search(
                text[start : pos + len(notice.phrase) + 2 + notice.max_edits]
            ):
                verified.add(
                    (
                        sum(match.fuzzy_counts),
                        start + match.start(1),
                        start + match.end(1),
                        notice,
                    )
                )
        covered = defaultdict(set)
        for edits, start, end, notice in sorted(verified):
            if covered[notice].isdisjoint(range(start, end)):
                covered[notice].update(range(start, end))
                yield start, end, edits, notice
