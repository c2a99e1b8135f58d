"""Tests for the corpus pipeline: end-to-end filtering and edge-case handling in each stage."""

import random

import pytest
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from chargelake.llm.tokenizing import Vocabulary
from tests.builders import table
from tests.compare import collect_rows
from tests.llm.corpora import documents, random_words
from tests.llm.test_packing import decode_token_ids

RNG = random.Random(14)
BENCHMARK_ITEM = " ".join(random_words(RNG, 30))


def make_labelled_documents(spark, texts, doc_ids=None):
    label_columns = {
        "lang": when(col("doc_id") != 1, "xx"),
        "source": lit(None).cast("string"),
    }
    return documents(spark, texts, doc_ids).withColumns(
        label_columns | {"n_chars": length("text").cast("long")}
    )


@pytest.fixture
def corpus_dir(spark, tmp_path):
    table(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_only_clean_text_is_packed(spark, corpus_dir):
    first, second, third = (" ".join(random_words(RNG, 300)) for _ in range(3))
    rewrapped = "\n".join(
        " ".join(first.split()[start : start + 50]) for start in range(0, 300, 50)
    )
    texts = [
        f"menu bar\n{first}",
        f"{second}\nMenu | Bar",
        "12345",
        first,
        f"{rewrapped} end",
        f"{third} {BENCHMARK_ITEM}",
        None,
    ]
    make_labelled_documents(spark, texts).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )

    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            decode_token_ids(piece.token_ids)
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == {0: texts[0], 1: second}


def test_removes_near_duplicate_with_every_line_modified(spark, corpus_dir):
    rng = random.Random(15)
    lines = [
        (random_words(rng, n_words), step)
        for n_words in (10, 30, 60)
        for step in (5, 10)
        for _ in range(4)
    ]
    original = "\n".join(" ".join(words) for words, _ in lines)
    near_duplicate = "\n".join(
        " ".join(
            word if index % step != 2 else f"{word}x"
            for index, word in enumerate(words)
        )
        for words, step in lines
    )
    docs_df = make_labelled_documents(spark, [original, near_duplicate], [0, 2])
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")

    assert corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir).count() == 2
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, corpus_dir).collect()
    } == {0}


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("language_id", [(3, 7), (3, 7), (4, 600_000)]),
        ("line_dedup", [(1, None), (2, 0), (3, 3), (3, 3), (4, 600_000)]),
        ("jaccard_join", [(1, None), (2, 0), (3, 7), (4, 600_000)]),
        ("decontamination", [(1, None), (2, 0), (3, 7), (3, 7), (4, 600_000)]),
    ],
)
def test_filtering_stages_handle_edge_cases_and_empty_input(
    spark, corpus_dir, stage, expected
):
    docs_df = make_labelled_documents(
        spark,
        [None, "", "one\nOne", "one\nOne", "long " * 120_000, "no id"],
        [1, 2, 3, 3, 4, None],
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    filtered_df = run_stage(spark, docs_df, corpus_dir)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and sorted(collect_rows(filtered_df.select("doc_id", "n_chars"))) == expected
    )
    assert run_stage(spark, docs_df.limit(0), corpus_dir).count() == 0


def test_packing_stage_handles_edge_cases_and_empty_input(spark, corpus_dir):
    docs_df = make_labelled_documents(
        spark, [None, "", "one", "one", " a" * 1024, "no id"], [1, 2, 3, 3, 4, None]
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).select(
        "doc_id", "length"
    )
    assert sorted(collect_rows(pieces_df)) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (3, 2),
        (4, 1),
        (4, 1024),
    ]
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df.limit(0), corpus_dir).count() == 0
    )
