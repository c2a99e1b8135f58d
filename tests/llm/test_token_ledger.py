"""Tests that token totals reflect inserts, updates and deletes, with each batch applied exactly once."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chargelake.llm.token_ledger import (
    TokenLedger,
    TokenTotalsJob,
    count_document_tokens,
)
from chargelake.llm.tokenizing import Vocabulary
from chargelake.sources import filesystem
from tests.builders import table
from tests.compare import assert_same_rows, collect_rows
from tests.failures import crash_at
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def test_totals_match_reference_token_counts(spark, ledger):
    vocabulary = Vocabulary.load()
    texts = [*EDGE_CASE_TEXTS, "many words " * 50_000]
    docs_df = documents(spark, texts).withColumns(
        {"source": lit("web"), "lang": lit(None).cast("string")}
    )
    assert (
        ledger.commit("empty", count_document_tokens(docs_df.limit(0), vocabulary))
        and ledger.totals().isEmpty()
    )
    ledger.commit(
        "all",
        count_document_tokens(
            docs_df.union(docs_df).withColumn("n_tokens", lit(-1)), vocabulary
        ),
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    n_tokens = sum(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )
    n_bytes = sum(len((text or "").encode()) for text in texts)
    assert collect_rows(ledger.totals()) == [
        ("web", None, vocabulary.version, len(texts), n_tokens, n_bytes)
    ]


def test_changes_apply_exactly_once_across_crash_replay_and_compaction(spark, ledger):
    def commit(batch_id, counts, deletes=()):
        return ledger.commit(
            batch_id,
            table(spark, COUNTS_SCHEMA, counts),
            table(spark, "doc_id long", zip(deletes)),
        )

    first_batch = [
        (1, "web", "en", "v1", 10, 40),
        (1, "web", "en", "v2", 8, 40),
        (2, "web", "en", "v1", 5, 20),
    ]
    first_batch += [
        (3, "book", "de", "v1", 7, 30),
        (3, "book", "de", "v2", 6, 30),
        (None, "web", "en", "v1", 99, 99),
    ]
    commit("first", first_batch)
    totals_before_crash = collect_rows(ledger.totals())

    second_batch = [
        (1, "web", "fr", "v1", 12, 44),
        (2, "web", "en", "v1", 6, 20),
        (2, "web", "en", "v1", 4, 20),
        first_batch[3],
    ]
    with crash_at(filesystem, "rename"):
        commit("second", second_batch, deletes=[3, 3, 77, None])
    assert_same_rows(ledger.totals(), totals_before_crash)
    assert commit("second", second_batch, deletes=[3, 3, 77, None])
    ledger.compact()
    assert not commit("first", first_batch)

    expected = [
        ("web", "fr", "v1", 1, 12, 44),
        ("web", "en", "v2", 1, 8, 40),
        ("web", "en", "v1", 1, 6, 20),
    ]
    assert_same_rows(ledger.totals(), expected)
    commit("third", [], deletes=[1])
    assert collect_rows(ledger.totals()) == expected[2:] and collect_rows(
        ledger.documents()
    ) == [(2, *expected[2])]


def test_change_stream_applies_exactly_once_across_restart_and_replay(spark, tmp_path):
    schema = "doc_id long, revision long, is_deleted boolean, source string, lang string, text string"
    feed_dir = str(tmp_path / "changes")
    vocabulary = Vocabulary.load()

    def ingest_changes(*changes):
        table(spark, schema, changes).coalesce(1).write.mode("append").parquet(feed_dir)
        job = TokenTotalsJob(spark, str(tmp_path / "totals"), vocabulary)
        job.catch_up(spark.readStream.schema(schema).parquet(feed_dir))
        return job

    first_batch = [
        (1, 1, False, "web", "en", "one two"),
        (2, None, None, "web", "en", "one"),
        (3, 1, None, None, None, None),
    ]
    assert_same_rows(
        ingest_changes(*first_batch).read().drop("tokenizer_version"),
        [("web", "en", 2, 3, 10), (None, None, 1, 0, 0)],
    )

    reinsert_changes = [
        (1, 2, True, None, None, None),
        (1, 3, False, "web", "fr", "un"),
        (1, None, False, "web", "en", "a b"),
    ]
    job = ingest_changes(
        *reinsert_changes,
        (3, 2, True, None, None, None),
        (3, 2, False, "web", "en", "tie"),
    )
    job.handle_batch(table(spark, schema, first_batch).coalesce(1), 0)
    assert_same_rows(
        job.read().drop("tokenizer_version"),
        [("web", "en", 1, 1, 3), ("web", "fr", 1, 1, 2)],
    )


def test_deltas_are_merged_as_batches_accumulate(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
    ledger = TokenLedger(spark, str(tmp_path), merge_factor=2)
    table_counts = []
    for batch_id in range(1, 7):
        ledger.commit(
            f"batch-{batch_id}",
            table(
                spark, schema, [(batch_id % 3, "web", "en", "v1", batch_id, 1)]
            ).coalesce(1),
        )
        table_counts.append(
            len({path.rpartition("/")[0] for path in ledger.documents().inputFiles()})
        )

    assert table_counts == [1, 1, 2, 1, 2, 2]
    assert_same_rows(
        ledger.documents().select("doc_id", "n_docs", "n_tokens"),
        [(0, 1, 6), (1, 1, 4), (2, 1, 5)],
    )
    assert collect_rows(ledger.totals()) == [("web", "en", "v1", 3, 15, 3)]
