"""Build training sequences: language filtering, line deduplication, near-duplicate removal, decontamination, packing.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and all but the last preserve
their input columns, regardless of name. Rows with a null ``doc_id`` cannot be traced, so every stage
drops them. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from chargelake.llm import decontamination, jaccard, language, line_dedup, packing
from chargelake.llm.tables import read_corpus_table
from chargelake.llm.tokenizing import Vocabulary
from chargelake.session import get_spark
from chargelake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop documents it cannot classify confidently.

    Texts that are null or have no letters are dropped. Rows with a null ``lang`` are still scored. Duplicates are kept.
    """
    docs = _drop_null_doc_ids(docs)
    return language.filter_languages(docs, language.fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of duplicates and recompute ``n_chars`` for modified documents.

    Documents reduced to whitespace are dropped. Those whose text was already null or empty are unchanged, and
    duplicate rows are processed identically.
    """
    docs = _drop_null_doc_ids(docs)
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned_df = line_dedup.remove_lines(
        nested_df, line_dedup.duplicate_lines(docs), report_as="removed"
    )
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts never match other documents, so all are kept.
    """
    return jaccard.drop_similar_documents(_drop_null_doc_ids(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null, empty and duplicate rows are kept unless contaminated."""
    return decontamination.drop_contaminated(
        _drop_null_doc_ids(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a sequence of at most 1,024 tokens.

    A null or empty text becomes a single end-of-text token. Duplicate rows are each packed.
    """
    return packing.pack_documents(_drop_null_doc_ids(docs), Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(get_spark("corpus-pipeline"), args.corpus)
    ).write.parquet(args.output)


def _drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())


if __name__ == "__main__":
    main()
