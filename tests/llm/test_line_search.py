"""Tests that the candidate line search finds every similar pair with few false positives."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chargelake.llm import line_dedup, line_search, line_sketches
from chargelake.llm.fuzzy_lines import (
    LONG_LINE_MATCHES,
    PrefixFilter,
    are_similar,
    normalise_lines,
    find_match_candidates,
)
from chargelake.llm.texts import segment_ids
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, random_words


def build_buckets(texts, min_similarity=0.8):
    lines = normalise_lines(pa.array(map(" ".join, texts), pa.large_string()))
    prefix_filter = PrefixFilter(min_similarity)
    keys = prefix_filter.keys(lines)
    line_ids = segment_ids(keys.offsets.to_numpy())
    postings = np.zeros(len(line_ids), line_sketches.POSTING_DTYPE)
    postings["key"], postings["doc_id"] = (
        keys.values.to_numpy().astype(np.uint32),
        line_ids,
    )
    postings["size"], postings["sketch"] = (
        np.diff(lines.bounds)[line_ids],
        lines.sketches()[line_ids],
    )

    match_counts = Counter()
    buckets = defaultdict(set)
    for batch in line_sketches.find_pairs_by_key(
        np.array_split(postings, 3), prefix_filter
    ):
        for left, _, right, _, n in zip(*batch.to_pydict().values()):
            match_counts[left, right] += n
    for (left, right), n in match_counts.items():
        if n >= LONG_LINE_MATCHES:
            buckets[left].add(left)
            buckets[right].add(left)
    return buckets


@pytest.mark.parametrize("max_key_lines", [3, 1000])
@pytest.mark.parametrize("min_similarity", [0.5, 2 / 3, 0.8, 0.9])
def test_all_similar_pairs_share_a_bucket(monkeypatch, min_similarity, max_key_lines):
    monkeypatch.setattr(line_sketches, "MAX_KEY_LINES", max_key_lines)
    rng = random.Random(21)
    edit_interval = round(1 / (1 - min_similarity))
    bases = [
        *(random_words(rng, n_words) for n_words in (5, 10, 30, 80, 150, 300)),
        ["a", "b", "c"] * 50,
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(len(base) // edit_interval + 1))
        for base in bases
        for _ in range(14)
    ] + bases
    lines += [
        [
            word if pos % edit_interval != 1 else str(pos)
            for pos, word in enumerate(base)
        ]
        for base in bases
    ]
    buckets = build_buckets(lines, min_similarity)
    for left, right in combinations(range(len(lines)), 2):
        if lines[left] != lines[right] and not buckets[left] & buckets[right]:
            assert not are_similar(lines[left], lines[right], min_similarity)


@pytest.mark.parametrize("n_words", [12, 60, 300])
def test_lines_sharing_only_a_phrase_are_not_candidates(n_words):
    lines = [[f"w{line}x{pos}" for pos in range(n_words)] for line in range(200)]
    for line_number, line in enumerate(lines):
        line[3:9] = [f"phrase{line_number // 5}x{pos}" for pos in range(6)]
    assert not build_buckets(lines)


def test_skips_sketch_comparison_for_already_connected_lines(monkeypatch):
    original_judge = line_sketches._Sketches.judge
    pair_counts = []

    def judge_spy(sketches, left_indices, right_indices):
        pair_counts.append(len(left_indices))
        return original_judge(sketches, left_indices, right_indices)

    monkeypatch.setattr(line_sketches._Sketches, "judge", judge_spy)
    postings = np.zeros(2000, line_sketches.POSTING_DTYPE)
    postings["size"], postings["doc_id"] = 1000, np.arange(2000)[::-1]
    postings["sketch"] = np.random.default_rng(23).integers(
        0, 1 << 64, (2000, 3), np.uint64
    )
    pairs = pa.Table.from_batches(
        line_sketches.find_pairs_by_key([postings], PrefixFilter(0.8))
    )
    assert sum(pair_counts) < 50_000
    assert sorted(zip(*pairs.to_pydict().values())) == [
        (0, 0, doc_id, 0, LONG_LINE_MATCHES) for doc_id in range(1, 2000)
    ]


def test_prunes_pairs_with_same_vocabulary_but_different_word_counts():
    texts = ["a " * 30 + "b " * 10, "a " * 10 + "b " * 30, "a " * 22 + "b " * 18]
    lines = normalise_lines(pa.array(texts, pa.large_string())).words().to_pylist()
    assert {
        index: candidates.tolist()
        for index, candidates in find_match_candidates(lines, 0.8)
    } == {1: [], 2: [0]}


def test_word_hashes_depend_on_every_byte():
    words = sorted(
        {
            "a" * n_before + "b" + "a" * n_after
            for n_before in range(20)
            for n_after in range(20)
        }
    )
    hashes = normalise_lines(
        pa.array([" ".join(words), ", ".join(words).upper()], pa.large_string())
    ).hashes
    assert (
        len(set(hashes)) == len(words)
        and (hashes[: len(words)] == hashes[len(words) :]).all()
    )


def test_finds_all_duplicates_across_shards_and_slices(spark, monkeypatch):
    monkeypatch.setattr(line_search, "_MIN_SHARE_WORDS", 100)
    monkeypatch.setattr(line_search, "_SLICE_WORDS", 100)
    rng = random.Random(22)
    lines = [
        random_words(rng, n_words) for n_words in (5, 10, 40, 300) for _ in range(10)
    ]
    near_duplicates = [
        [word if pos % 5 != 2 else str(pos) for pos, word in enumerate(line)]
        for line in lines
    ]
    docs_df = documents(
        spark, ["\n".join(map(" ".join, text)) for text in (lines, near_duplicates)]
    )
    assert_same_rows(
        line_dedup.duplicate_lines(docs_df),
        [(1, line, 0, line) for line in range(len(lines))],
    )


def test_pipeline_fetches_words_for_few_false_positives(spark, monkeypatch):
    original_with_words = line_dedup._with_words
    fetch_counts = []

    def with_words_spy(candidates_df, texts):
        fetch_counts.append(candidates_df.count())
        return original_with_words(candidates_df, texts)

    monkeypatch.setattr(line_dedup, "_with_words", with_words_spy)
    texts = [
        " ".join(f"w{line // 2 if pos < 20 else -line - 99}x{pos}" for pos in range(30))
        for line in range(40)
    ]
    docs_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    assert corpus_pipeline.drop_repeated_lines(spark, docs_df, "").count() == len(texts)
    assert fetch_counts[0] <= len(texts) // 10


@pytest.fixture
def counted_words(monkeypatch):
    original_learn, totals = PrefixFilter.learn, []

    def learn_spy(prefix_filter, slots, counts):
        totals.append(counts[slots < line_search.N_SLOTS // 2].sum())
        original_learn(prefix_filter, slots, counts)

    monkeypatch.setattr(PrefixFilter, "learn", learn_spy)
    return totals


def make_numbered_documents(spark, n_docs, n_words):
    text_expr = f"array_join(sequence(id * {n_words}, (id + 1) * {n_words} - 1), ' ')"
    return spark.range(0, n_docs, 1, 3).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "0L AS n_chars"
    )


def test_counts_every_word_in_large_corpus(spark, counted_words):
    assert line_dedup.duplicate_lines(
        make_numbered_documents(spark, 2100, 1000)
    ).isEmpty()
    assert counted_words == [2_100_000]


def test_pipeline_counts_every_word_in_large_corpus(spark, counted_words):
    assert (
        corpus_pipeline.drop_repeated_lines(
            spark, make_numbered_documents(spark, 2100, 1000), ""
        ).count()
        == 2100
    )
    assert counted_words == [2_100_000]
