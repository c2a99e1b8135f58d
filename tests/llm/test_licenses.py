"""Tests for exact and fuzzy matching of license notices."""

import random
import re

from chargelake.llm import licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    reference_edit_distance,
)


def collect_notices(spark, texts, *notices):
    return licenses.find_notices(documents(spark, texts), *notices).collect()


def test_exact_notices_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "MIT ",
        "mit-",
        "License. ",
        "license\n",
        "Apache_",
        "general  ",
        "public ",
        "sub",
        "é",
        "K",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=60)) for _ in range(100)]
        + EDGE_CASE_TEXTS
        + ["word " * 300_000 + "MIT License"]
    )
    for text, row in zip(texts, collect_notices(spark, texts), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = [
            notice.phrase.split()
            for notice in licenses.NOTICES
            if notice.phrase.split()[0] in words
        ]
        expected = [
            (start, p)
            for start in range(len(words))
            for p in phrases
            if words[start : start + len(p)] == p
        ]
        assert row.n_words == len(words)
        assert [
            (match.word, match.phrase.split())
            for match in row.notices
            if match.edits == 0
        ] == expected


def test_spans_are_code_point_offsets_into_original_text(spark):
    # The notices are intentionally misspelt.
    text = "é𝔘 — the Apachee\n  Licénse, (MIT-Licence) allrights reserved; submit license, Apache Lxxxnse"
    (row,) = collect_notices(spark, [text])
    assert [
        (match.label, text[match.start : match.end], match.edits)
        for match in row.notices
    ] == [
        ("apache", "Apachee\n  Licénse", 2),
        ("mit", "MIT-Licence", 1),
        ("proprietary", "allrights reserved", 1),
    ]


def test_corrupted_notice_matches_iff_within_max_edit_distance(spark):
    rng = random.Random(4)
    notice = licenses.LicenseNotice("gpl", "general public license", 3)
    texts = []
    for _ in range(300):
        corrupted = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(corrupted) + 1)
            corrupted[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "e", " "])
        texts.append(
            " ".join(
                [
                    *random_words(rng, rng.randint(0, 2)),
                    "".join(corrupted),
                    *random_words(rng, rng.randint(0, 2)),
                ]
            )
        )

    for text, row in zip(texts, collect_notices(spark, texts, [notice]), strict=True):
        words = text.split()
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(
            reference_edit_distance(ngram, notice.phrase) for ngram in ngrams
        )
        assert [match.edits for match in row.notices] == (
            [min_distance] if min_distance <= 3 else []
        ), text
