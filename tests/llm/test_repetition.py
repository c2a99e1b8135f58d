"""Tests for repetition metrics against a brute-force reference, and for the rule thresholds."""

import random
from collections import defaultdict

from chargelake.llm import repetition
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, spaced_words


def reference_repetition_metrics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    n_chars = sum(map(len, words))
    repeated_lines = [line for index, line in enumerate(lines) if line in lines[:index]]
    fractions = [len(repeated_lines) / max(len(lines), 1)]
    repeated_char_counts = [
        sum(len(word) for line in repeated_lines for word in spaced_words(line))
    ]
    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        repeated_ngrams = {
            ngram: starts
            for ngram, starts in starts_by_ngram.items()
            if len(starts) > 1
        }
        if n <= 4:
            repeated_char_counts.append(
                max(
                    (
                        len(starts) * len("".join(ngram))
                        for ngram, starts in repeated_ngrams.items()
                    ),
                    default=0,
                )
            )
        else:
            duplicate_positions = {
                start + offset
                for starts in repeated_ngrams.values()
                for start in starts[1:]
                for offset in range(n)
            }
            repeated_char_counts.append(
                sum(len(words[position]) for position in duplicate_positions)
            )
        if n == 8:
            n_repeat_words = len(
                {
                    start + offset
                    for starts in repeated_ngrams.values()
                    for start in starts
                    for offset in range(n)
                }
            )
    fractions += [
        min(1.0, char_count / max(n_chars, 1)) for char_count in repeated_char_counts
    ]
    return (
        len(words),
        n_chars,
        sum(map((text or "").count, "#*$%&|<>")),
        len(repeated_lines),
        n_repeat_words,
        *fractions,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "bé ", "a ", "bé ", "#<> ", "\n", "\t", "c"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randint(0, 150)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(
            random_words(rng, 180_000) + ["the same nine words at the very far end"] * 2
        ),
        *texts[:9],
    ]
    expected = [
        (doc_id, *reference_repetition_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(repetition.measure_repetition(documents(spark, texts)), expected)


def test_rules_at_threshold_boundaries(spark):
    words = [f"w{index:02}" for index in range(100)]
    word_lists = [
        words[:19],
        words[:20],
        words[:90] + words[:10],
        words[:85] + words[:15],
        words[:84] + words[:16],
    ]
    result_df = repetition.judge_repetition(
        documents(spark, [" ".join(doc_words) for doc_words in word_lists])
    )
    assert collect_rows(
        result_df.selectExpr("base_failed", "kept", "size(failed_rules)")
    ) == [
        (True, False, 0),
        (False, True, 0),
        (False, True, 0),
        (False, False, 5),
        (True, False, 6),
    ]
