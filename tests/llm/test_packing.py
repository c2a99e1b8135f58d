"""Tests for lossless tokenization and minimum-slack bin packing."""

import os
import random
from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargelake.llm import packing
from chargelake.llm.tokenizing import TOKEN_DTYPE, Vocabulary, tokenize_into_pieces
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words


def decode_token_ids(token_bytes):
    return np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if length > max(remaining_capacities, default=0):
            remaining_capacities.append(capacity)
        remaining_capacities[
            remaining_capacities.index(
                min(slack for slack in remaining_capacities if slack >= length)
            )
        ] -= length
    return len(remaining_capacities)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_reference_token_ids(spark, file):
    rng = random.Random(6)
    vocabulary = Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], file)))
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x85",
        "the",
        "'s",
        "é",
        "中",
        "12",
        "!",
        "<|endoftext|>",
        "🙂",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [" ".join(random_words(rng, 5000)), " a" * 15, " a" * 16]
    pieces = sorted(
        tokenize_into_pieces(documents(spark, texts), vocabulary, 16, 2).collect()
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = range(len(token_ids), 0, -16)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, piece_index, start, end - start, token_ids[start:end])
            )
    assert [(*row[:4], decode_token_ids(row.token_ids)) for row in pieces] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_minimizes_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for bin_pattern, n_bins in packing.pack_min_bin_slack(Counter(lengths), 20):
        for _ in range(n_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = (
                longest + sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            )
            assert bin_pattern <= remaining and sum(bin_pattern.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= bin_pattern
    assert not remaining


def test_min_bin_slack_uses_fewer_bins_than_best_fit_decreasing():
    assert best_fit_decreasing([3, 3, 2, 2, 2, 2], 7) == 3
    assert (
        sum(
            n_bins
            for _, n_bins in packing.pack_min_bin_slack({3: 2 * 10**9, 2: 4 * 10**9}, 7)
        )
        == 2 * 10**9
    )


def test_sequences_are_contiguous_and_contain_each_piece_once(spark):
    rng = random.Random(7)
    texts = (
        [" a" * rng.randint(0, 150) for _ in range(200)]
        + [" b" * 9] * 100
        + EDGE_CASE_TEXTS
    )
    docs_df = documents(
        spark, texts + ["again"] * 3, [*range(len(texts)), -1, -1, None]
    )
    packed_df = packing.pack_documents(docs_df, Vocabulary.load(), capacity=64)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        tokenize_into_pieces(docs_df, Vocabulary.load(), 64, 2),
    )
    assert_same_rows(packing.pack_pieces(packed_df.repartition(5), 64), packed_df)

    pieces = packed_df.sort("offset").collect()
    sequences = sorted(packing.assemble_sequences(packed_df).collect())
    assert len(sequences) <= best_fit_decreasing([piece.length for piece in pieces], 64)
    for sequence_id, sequence in enumerate(sequences):
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence_id
        ]
        assert [*sequence.offsets, sequence.length] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces),
        ]
        assert sequence.length <= 64 and sequence.token_ids == b"".join(
            piece.token_ids for piece in sequence_pieces
        )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            table(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )
