"""Predefined queries that each apply one operator to a full corpus table and return a flat schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from chargelake.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    line_dedup,
    packing,
    repetition,
    secret_scan,
    urls,
)
from chargelake.llm.tables import read_corpus_table
from chargelake.llm.tokenizing import Vocabulary, tokenize_into_pieces

# Exact names of the three most common licenses, which are counted separately from other notices.
BASE_PHRASES = ("mit license", "apache license", "general public license")

# Sample URL policy, as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences, with a checksum in place of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, Vocabulary.load(), packing.SEQUENCE_LENGTH, packing.END_OF_TEXT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    verdicts = repetition.judge_repetition(
        read_corpus_table(spark, data_dir, "documents")
    )
    return verdicts.withColumn("failed_rules", array_join("failed_rules", ","))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, scored by the best match's normalized edit similarity."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return licenses.find_notices(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        _format_spans(col("notices"), "label").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the pattern-based matches."""

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("secrets", lambda span: ~span["confirmed"])
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_kind, secret_scan.PATTERN_KINDS),
        sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind").alias("spans"),
        (size("secrets") - size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The 25 percent flagged as ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "byte_share"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_lines(
        docs, line_dedup.duplicate_lines(docs), report_as="removed"
    ).select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("n_removed_lines"),
        array_join("removed", ",").alias("removed_lines"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.group_similar_documents(docs, shingle_words=3, min_similarity=0.9)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, with the item ids, maximum coverage and whether values changed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    contaminated_docs = leaks.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        array_join(sort_array(collect_set("item_id")), ",").alias("item_ids"),
        F.max("coverage").alias("coverage"),
        (F.max("n_changed_slots") > 0).alias("reparameterised"),
    )
    defaults = {
        "contaminated": False,
        "item_ids": "",
        "coverage": 0.0,
        "reparameterised": False,
    }
    return (
        docs.select("doc_id").join(contaminated_docs, "doc_id", "left").fillna(defaults)
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether :data:`URL_RULES` allow or block each web page, matching on its own URL or an alias."""
    return urls.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        urls.create_rule_table(spark, URL_RULES),
    )


def _format_spans(spans: Column, name: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[name], span["start"], span["end"])
        ),
        ",",
    )
