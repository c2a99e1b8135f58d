"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from chargelake.llm import jaccard
from chargelake.llm.shingles import compute_partition_signatures, build_shingle_sets
from chargelake.llm.voronoi import JaccardSpace
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    spaced_words,
)


def make_near_duplicate_corpus(seed):
    """Generate a near-duplicate cluster, an edit chain, texts sharing a passage, and short small-vocabulary texts."""
    rng = random.Random(seed)
    base = random_words(rng, 120)
    passage = random_words(rng, 80)
    edit_chain = [random_words(rng, 100)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(1, 2)))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)
    ] + edit_chain
    texts += [passage + random_words(rng, rng.randint(1, 25)) for _ in range(40)]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(1, 7)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def reference_jaccard_join(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for words in map(spaced_words, map(ascii_lower, texts)):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(1, len(words) - shingle_size + 1))
            }
            - {()}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b - a))
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ], edges


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_signature_overlap_of_similar_sets_exceeds_slack(width, percent):
    texts = make_near_duplicate_corpus(width)
    set_ids, columns = compute_partition_signatures(
        *build_shingle_sets(pa.array(texts, pa.large_string()), width),
        Fraction(percent, 100),
    )
    signatures_by_set = [[] for _ in texts]
    for set_id, slack, signatures in zip(
        set_ids, columns["spare"], columns["signatures"].to_pylist()
    ):
        signatures_by_set[set_id].append((slack, set(signatures)))
    for left, right in reference_jaccard_join(texts, width, percent)[1]:
        assert any(
            len(a & b) > max(slack_a, slack_b)
            for slack_a, a in signatures_by_set[left]
            for slack_b, b in signatures_by_set[right]
        )


@pytest.mark.parametrize("every_link", [False, True])
@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 95)])
def test_recursive_partitioning_neither_drops_nor_duplicates_edges(
    width, percent, every_link
):
    texts = make_near_duplicate_corpus(percent)
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.large_string()), width)
    space = JaccardSpace(
        [shingles.tobytes() for shingles in np.split(hashes, offsets[1:-1])],
        Fraction(percent, 100),
        every_link,
    )
    roots, degrees = space.join(
        np.zeros(len(texts), np.int64), np.ones(len(texts), np.int64), 0
    )
    _, _, expected_roots, expected_degrees = zip(
        *reference_jaccard_join(texts, width, percent)[0]
    )
    assert tuple(roots) == expected_roots and (
        tuple(degrees) == expected_degrees or not every_link
    )


@pytest.mark.parametrize(
    ("width", "percent", "count_links", "max_region_docs"),
    [(3, 90, False, 40), (5, 80, True, 40), (3, 90, True, 2000)],
)
def test_groups_match_brute_force_regardless_of_region_size(
    spark, width, percent, count_links, max_region_docs
):
    texts = make_near_duplicate_corpus(0) + EDGE_CASE_TEXTS * 2
    groups_df = jaccard.group_similar_documents(
        documents(spark, texts), width, percent / 100, count_links, max_region_docs
    )
    assert_same_rows(
        groups_df,
        [
            row[: 3 + count_links]
            for row in reference_jaccard_join(texts, width, percent)[0]
        ],
    )


def test_deduplicates_threshold_ties_long_texts_and_repeated_rows(spark):
    rng = random.Random(8)
    short_a = random_words(rng, 14)
    short_b = random_words(rng, 14)
    long_words = random_words(rng, 200_000)
    texts = [
        short_a,
        short_a[:12],
        short_b,
        short_b[:11],
        long_words,
        random_words(rng, 3000) + long_words,
        long_words[:100_000],
        short_a,
        short_b,
    ]
    docs_df = documents(
        spark, [*map(" ".join, texts), None, None], [0, 1, 2, 3, 4, 5, 6, 0, None, 7, 8]
    )
    deduplicated_df = jaccard.drop_similar_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_rows(deduplicated_df.select("doc_id"))) == list(
        zip([0, 2, 3, 4, 6, 7, 8])
    )


def test_dropping_few_duplicates_does_not_shuffle_documents(spark, many_tasks):
    docs_df = spark.range(0, 300, 1, 3).selectExpr(
        "id AS doc_id", "concat('text number ', id % 298) AS text"
    )
    deduplicated_df = jaccard.drop_similar_documents(docs_df).select(
        "doc_id", "text", spark_partition_id().alias("task")
    )
    assert_same_rows(
        deduplicated_df,
        [(doc_id, f"text number {doc_id}", doc_id // 100) for doc_id in range(298)],
    )
