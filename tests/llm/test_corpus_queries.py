"""Tests for the built-in corpus queries on sample tables and for behaviour shared by all per-document operators."""

import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

from chargelake.llm import language, licenses, queries, repetition, secret_scan
from chargelake.llm.__main__ import main
from chargelake.llm.tables import read_corpus_table
from chargelake.llm.tokenizing import Vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents
from tests.llm.test_jaccard import reference_jaccard_join
from tests.llm.test_repetition import reference_repetition_metrics


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents").sort("doc_id").collect()


def write_corpus(spark, tmp_path, *texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "operator",
    [
        repetition.judge_repetition,
        licenses.find_notices,
        secret_scan.find_secrets,
        lambda docs_df: language.identify_languages(
            docs_df, language.LanguageModel((), None)
        ),
    ],
    ids=["repetition", "licenses", "secrets", "language"],
)
def test_operator_returns_one_row_per_input_row(spark, operator):
    docs_df = documents(spark, ["same", "same", None, ""], [1, 1, None, 2])
    first_row, duplicate_row, null_row, empty_row = collect_rows(operator(docs_df))
    assert first_row == duplicate_row and null_row == (None, *empty_row[1:])
    assert collect_rows(operator(docs_df.filter("doc_id < 0"))) == []


def test_piece_checksums_match_token_ids(spark, corpus_dir, docs):
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    token_ids = {
        doc.doc_id: [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in piece_token_ids)
        )


def test_repetition_counts_match_reference(spark, corpus_dir, docs):
    verdicts_df = queries.repetition_verdicts(spark, corpus_dir)
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[:6]),
        [(doc.doc_id, *reference_repetition_metrics(doc.text)[:5]) for doc in docs],
    )


def test_near_duplicate_groups_match_reference(spark, corpus_dir, docs):
    groups, _ = reference_jaccard_join([doc.text for doc in docs], 3, 90)
    expected = [
        (docs[index].doc_id, n_shingles, docs[root].doc_id)
        for index, n_shingles, root, _ in groups
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_deduplicated_texts_have_no_duplicate_lines(spark, corpus_dir, docs):
    deduplicated = queries.deduplicated_texts(spark, corpus_dir).collect()
    lines = [
        line
        for row in deduplicated
        for line in row.text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(deduplicated) == len(docs) and len(lines) == len(set(lines))
    assert len(lines) > 0.9 * len(
        {line for doc in docs for line in doc.text.split("\n")}
    )


def test_flags_only_documents_containing_benchmark_items(spark, corpus_dir, docs):
    items = [
        item.text.lower()
        for item in read_corpus_table(spark, corpus_dir, "benchmark").collect()
    ]
    expected = [
        (doc.doc_id, any(item in doc.text.lower() for item in items)) for doc in docs
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_language_accuracy_on_held_out_documents(spark, corpus_dir, docs):
    predictions = (
        queries.predicted_languages(spark, corpus_dir).sort("doc_id").collect()
    )
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(doc.doc_id).encode()) % 4 == 2 for doc in docs
    ]
    is_correct = [
        row.lang_pred == doc.lang for row, doc in zip(predictions, docs) if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_cli_writes_one_verdict_per_page(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("chargelake.llm.__main__.get_spark", lambda name: spark)
    main(["page_verdicts", corpus_dir, str(tmp_path / "verdicts")])
    verdicts = collect_rows(
        spark.read.parquet(str(tmp_path / "verdicts")).select("verdict")
    )
    assert len(verdicts) == read_corpus_table(spark, corpus_dir, "pages").count()
    assert set(verdicts) == {("allow",), ("block",)}


def test_license_labels_report_exact_matches_separately(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        "An MIT license, Apache Licence or mit-LICENSE",
        "mit licence",
        None,
    )
    assert_same_rows(
        queries.license_labels(spark, data_dir).drop("spans"),
        [
            (0, 8, 2, 1, 6, "mit", "apache,mit", 1.0),
            (1, 2, 0, None, None, "", "mit", 10 / 11),
            (2, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_secret_spans_are_counted_and_hashed(spark, tmp_path):
    # Dummy token, not a real credential.
    data_dir = write_corpus(spark, tmp_path, f"é token={'ab' * 12}", None)
    spans = "assign:2:32,hex:8:32"
    assert_same_rows(
        queries.secret_spans(spark, data_dir),
        [
            (0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0),
            (1, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
        ],
    )
