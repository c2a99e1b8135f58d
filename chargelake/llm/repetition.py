"""Quality filters that reject repetitive texts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from chargelake.llm.texts import (
    ROLLING_HASH_BASE,
    Words,
    bytes_isin,
    bounds_from_sizes,
    map_texts,
    segment_ids,
    splitmix64,
    segment_sums,
    split_words,
    text_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maximum allowed value of each metric, as published by Rae et al. (2021).
LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LONGEST_TOP_GRAM, _LONGEST_GRAM = 4, 10


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Compute repetition metrics over each full text. Words are split on ASCII whitespace and lines on line feeds.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in :data:`SYMBOLS`);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line, and their share of non-blank lines and of
      ``word_chars``;
    - ``n_repeat_words``: words covered by any occurrence of a repeated 8-gram;
    - for n = 2 to 4, the largest share of ``word_chars`` summed over the occurrences of a single repeated n-gram;
    - for n = 5 to 10, the share of ``word_chars`` covered by n-grams seen earlier in the text.

    Produces one row per input row, including duplicates and null ids. All metrics are zero for a null or empty text.
    """
    output_ddl = ", ".join(
        [f"{name} long" for name in _COUNTS] + [f"{name} double" for name in LIMITS]
    )
    return map_texts(docs.select("doc_id", "text"), _compute_metrics, output_ddl)


def judge_repetition(
    docs: DataFrame, limits: Mapping[str, float] = LIMITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add pass/fail columns to the output of :func:`measure_repetition`.

    ``base_failed`` flags texts shorter than ``min_words``, including nulls, or with over 30 percent of their
    words in repeated 8-grams. ``failed_rules`` lists the metrics that strictly exceed their ``limits``.
    A document is ``kept`` if it passes both checks.
    """
    n_words = col("n_words")
    violations = [when(col(name) > limit, name) for name, limit in limits.items()]
    verdicts = measure_repetition(docs).withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "failed_rules": array_compact(array(*violations).cast("array<string>")),
        }
    )
    passed = ~col("base_failed") & (size("failed_rules") == 0)
    return verdicts.select(
        "doc_id", *_COUNTS, "base_failed", passed.alias("kept"), "failed_rules", *LIMITS
    )


def _compute_metrics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.codes
    ]
    char_offsets = bounds_from_sizes(word_lengths)
    word_chars = np.diff(char_offsets[words.bounds])
    n_lines, n_dup_lines, dup_line_chars = _count_duplicate_lines(
        texts, words, char_offsets
    )
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": segment_sums(bytes_isin(data, SYMBOLS), offsets),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
    }

    text_ids = segment_ids(words.bounds)
    repeated_chars = {"dup_line_char_share": dup_line_chars}
    for n, starts, counts, is_first in _find_repeated_ngrams(words, text_ids):
        if n <= _LONGEST_TOP_GRAM:
            top_chars = repeated_chars[f"top_{n}gram_char_share"] = np.zeros(
                len(texts), np.int64
            )
            np.maximum.at(
                top_chars,
                text_ids[starts],
                counts * (char_offsets[starts + n] - char_offsets[starts]),
            )
        else:
            covered = _coverage_mask(starts[~is_first], n, len(word_lengths))
            repeated_chars[f"dup_{n}gram_char_share"] = segment_sums(
                word_lengths * covered, words.bounds
            )
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = segment_sums(
                _coverage_mask(starts, n, len(word_lengths)), words.bounds
            )
    return metrics | {
        name: np.minimum(chars / np.maximum(word_chars, 1), 1)
        for name, chars in repeated_chars.items()
    }


def _find_repeated_ngrams(
    words: Words, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each n with the start positions, per-text counts and first-occurrence mask of its repeated n-grams.

    An n-gram's rolling hash extends that of its first n - 1 words and is seeded per text, so n-grams do not match
    across texts. Only a repeated n-gram can be the prefix of a longer repeated one, so each pass sorts fewer hashes.
    """
    word_hashes = splitmix64(words.codes)
    starts = np.arange(len(word_hashes))
    hashes = splitmix64(~text_ids) * ROLLING_HASH_BASE + word_hashes
    for n in range(2, _LONGEST_GRAM + 1):
        in_bounds = starts + n <= words.bounds[text_ids[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        first_starts = np.full(len(counts), len(word_hashes))
        np.minimum.at(first_starts, ngram_ids, starts)
        yield n, starts, counts[ngram_ids], starts == first_starts[ngram_ids]


def _coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, np.bool_)
    covered[starts[:, None] + np.arange(n)] = True
    return covered


def _count_duplicate_lines(
    texts: pa.LargeStringArray, words: Words, char_offsets: np.ndarray
) -> list[np.ndarray]:
    """Count each text's non-blank lines, the duplicates among them, and the word characters in those duplicates."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    bounds = lines_per_text.offsets.to_numpy()
    text_ids = segment_ids(bounds)
    sizes = pc.binary_length(lines).to_numpy() + 1
    sizes[bounds[1:] - 1] -= 1
    line_chars = np.diff(
        char_offsets[np.searchsorted(words.starts, bounds_from_sizes(sizes))]
    )

    _, first_seen = np.unique(
        text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = line_chars > 0
    is_duplicate[first_seen] = False
    return [
        segment_sums(values, bounds)
        for values in (line_chars > 0, is_duplicate, line_chars * is_duplicate)
    ]
