"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelake.llm import fuzzy_lines, line_dedup
from chargelake.llm.fuzzy_lines import (
    PrefixFilter,
    are_similar,
    edit_distance,
    normalise_lines,
)
from chargelake.session import using_settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    reference_edit_distance,
)


def get_prefix_keys(lines, min_similarity=0.8, n_learned=0):
    texts = pa.array(map(" ".join, lines), pa.large_string())
    prefix_filter = PrefixFilter(min_similarity)
    prefix_filter.learn(*prefix_filter.tally(normalise_lines(texts[:n_learned])))
    return [
        set(keys) for keys in prefix_filter.keys(normalise_lines(texts)).to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("abc", max_size=80), st.text("abc", max_size=6), st.text("abc", max_size=6)
)
def test_edit_distance_matches_reference(shared, prefix, suffix):
    left, right = prefix + shared, shared + suffix
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert are_similar(left, right, 0.8) == (5 * distance <= max(len(left), len(right)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab", max_size=20),
    st.text("ab", max_size=20),
    st.text("abc", max_size=12),
    st.text("abc", max_size=12),
)
def test_similarity_matches_reference_with_common_prefix_and_suffix(
    prefix, suffix, left_middle, right_middle
):
    left = prefix + left_middle + suffix
    right = prefix + right_middle + suffix
    assert are_similar(left, right, 0.8) == (
        5 * reference_edit_distance(left, right) <= max(len(left), len(right))
    )


def test_common_prefix_and_suffix_are_trimmed_before_edit_distance(monkeypatch):
    compared_lengths = []

    def edit_distance_spy(left, right):
        compared_lengths.append((len(left), len(right)))
        return edit_distance(left, right)

    monkeypatch.setattr(fuzzy_lines, "edit_distance", edit_distance_spy)
    prefix, middle, suffix = (
        list(range(start, start + 100)) for start in (0, 100, 200)
    )
    assert are_similar(
        [*prefix, -1, *middle, *suffix], [*prefix, *middle, -2, *suffix], 0.8
    )
    assert compared_lengths == [(101, 101)]


@pytest.mark.parametrize(
    ("n_words", "n_edits"),
    [(5, 1), (10, 1), (10, 2), (20, 1), (60, 1), (60, 3), (60, 6), (60, 9), (60, 12)],
)
def test_edited_lines_share_a_key_and_unrelated_lines_do_not(n_words, n_edits):
    rng = random.Random(9)
    lines = [random_words(rng, n_words) for _ in range(500)]
    keys = get_prefix_keys(lines)
    edited_keys = get_prefix_keys(
        [apply_random_edits(rng, line, n_edits) for line in lines]
    )
    assert all(left & right for left, right in zip(keys, edited_keys, strict=True))
    assert len(set().union(*keys)) == sum(map(len, keys))


@pytest.mark.parametrize("n_learned", [0, 40])
@pytest.mark.parametrize("min_similarity", [0.3, 0.5, 0.6, 2 / 3, 0.7, 0.75, 0.8, 0.9])
def test_similar_lines_share_a_key_regardless_of_learned_frequencies(
    min_similarity, n_learned
):
    rng = random.Random(12)
    bases = [random_words(rng, n_words) for n_words in range(1, 22)]
    lines = {
        tuple(apply_random_edits(rng, base, rng.randrange(6)))
        for base in bases
        for _ in range(20)
    }
    lines = sorted(
        (
            lines
            | {line for n_words in range(8) for line in product("ab", repeat=n_words)}
        )
        - {()}
    )
    for (left, left_keys), (right, right_keys) in combinations(
        zip(lines, get_prefix_keys(lines, min_similarity, n_learned)), 2
    ):
        assert left_keys & right_keys or not are_similar(left, right, min_similarity)


def test_flags_duplicates_at_similarity_threshold_but_not_below(spark):
    rng = random.Random(13)
    lines = [
        random_words(rng, n_words)
        for n_words in (5, 10, 25, 60, 200)
        for _ in range(20)
    ]
    at_threshold = [
        [word if pos % 5 != 2 else "1" for pos, word in enumerate(line)]
        for line in lines
    ]
    below_threshold = [
        ["2", *(word if pos % 5 != 3 else "2" for pos, word in enumerate(line[1:]))]
        for line in lines
    ]
    docs_df = documents(
        spark,
        [
            "\n".join(map(" ".join, text))
            for text in (lines, at_threshold, below_threshold)
        ],
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            line_dedup.duplicate_lines(docs_df),
            [(1, line, 0, line) for line in range(len(lines))],
        )


@pytest.mark.parametrize("max_bucket_lines", [8, 500])
def test_groups_match_brute_force_regardless_of_bucket_size(spark, max_bucket_lines):
    rng = random.Random(10)
    bases = [random_words(rng, n_words) for n_words in (1, 4, 5, 9, 12, 20, 20, 30)]
    texts = [
        "\n".join(
            " ".join(
                apply_random_edits(rng, rng.choice(bases), rng.choice([0, 1, 1, 2, 5]))
            )
            for _ in range(5)
        )
        for _ in range(60)
    ]
    texts += [
        " ".join(reversed(bases[-1])),
        " ".join(reversed(bases[-1][1:])),
        *EDGE_CASE_TEXTS[:7],
    ]
    lines = {
        (doc_id, line_number): words
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if (words := re.findall(r"\w+", line))
    }
    edges = [
        (a, b)
        for a, b in combinations(lines, 2)
        if 5 * reference_edit_distance(lines[a], lines[b])
        <= max(len(lines[a]), len(lines[b]))
    ]
    expected = [
        (*node, *root)
        for node, root in reference_connected_components(lines, edges).items()
        if node != root
    ]
    assert_same_rows(
        line_dedup.duplicate_lines(
            documents(spark, texts), max_bucket_lines=max_bucket_lines
        ),
        expected,
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_duplicates_map_to_first_occurrence_across_batches_and_extreme_ids(
    spark, batch_rows
):
    ids = [2**63 - 1, 300, 5, 300, 70_000, 2**40, -(2**63), 5]
    docs_df = documents(
        spark, [f"menu\na b c d {doc_id % 1000}\nMenu!" for doc_id in ids], ids
    )
    line_mappings = {
        (doc_id, line, min(ids), line % 2) for doc_id in ids for line in range(3)
    }
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_same_rows(
            line_dedup.duplicate_lines(docs_df),
            [row for row in line_mappings if row[:2] != row[2:]],
        )


def test_removes_only_duplicate_lines(spark):
    rng = random.Random(11)
    long_line = random_words(rng, 30_000)
    texts = [
        "Home | Café\n\nfirst\n***\nhome, CAFÉ!",
        "\n“Home” – café\r\nsecond\n***\n",
        "first",
        None,
        " ".join(long_line),
        " ".join(apply_random_edits(rng, long_line, 20)) + "\nlast",
    ]
    docs_df = documents(spark, [*texts, texts[1], "first"], [0, 1, 2, 3, 4, 5, 1, None])
    deduplicated_df = line_dedup.remove_lines(
        docs_df, line_dedup.duplicate_lines(docs_df), report_as="removed"
    )

    assert deduplicated_df.columns == [*docs_df.columns, "removed"]
    assert set(collect_rows(deduplicated_df.select("row", "lines", "gone"))) == {
        ("extra",) * 3
    }
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "removed"),
        [
            (0, "Home | Café\n\nfirst\n***", [4]),
            *[(1, "\nsecond\n***\n", [1])] * 2,
            (2, "", [0]),
            (3, None, []),
            (4, texts[4], []),
            (5, "last", [0]),
            (None, "first", []),
        ],
    )
