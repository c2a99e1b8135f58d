"""Exact and fuzzy line-level deduplication across a corpus."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    inline,
    sort_array,
    split,
    struct,
    when,
)

from chargelake.llm.components import connected_components
from chargelake.llm.fuzzy_lines import (
    are_similar,
    normalise_lines,
    find_match_candidates,
)
from chargelake.llm.line_search import find_candidate_pairs, build_line_index
from chargelake.llm.line_wordings import deduplicate_exact_lines
from chargelake.llm.regions import map_regions, find_pending_regions, split_into_tiles
from chargelake.llm.texts import TEXT_INDEX, map_texts
from chargelake.sources.scratch import Materializer, materialize, workspace

MIN_SIMILARITY = 0.8
MAX_BUCKET_LINES = 500

# Lines with more words than this are weighted as multiple lines, so that they cannot exhaust a task's memory.
_WORDS_PER_WEIGHT = 1000

_LINE_ID_TYPE = "struct<doc_id long, line int>"


def duplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    max_bucket_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Return each duplicate line (``doc_id``, ``line``) with its canonical line (``kept_doc_id``, ``kept_line``).

    Lines are zero-indexed and compared as lowercased words without punctuation. Lines with identical words belong to
    the same cluster. Other lines are linked if their word-level edit similarity is at least ``min_similarity``, with
    no false negatives. Clusters are the connected components, and the canonical line of each is the one with the
    lowest document id, then the lowest line number.

    Lines without words, null texts and rows with a null id are ignored. Rows that share an id must be identical and
    are treated as one document. ``max_bucket_lines`` limits the work per task and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    with workspace(docs.sparkSession, "lines") as store:
        exact_duplicates, candidate_pairs = _find_duplicates_and_candidates(
            texts, min_similarity, store
        )
        members = store(_with_words(_build_buckets(candidate_pairs), texts))
        components = connected_components(
            _find_verified_edges(members, min_similarity, max_bucket_lines, store),
            store,
        )

        exact_duplicates = exact_duplicates.join(
            components.withColumnRenamed("node", "first"), "first", "left"
        )
        exact_duplicates = exact_duplicates.selectExpr(
            "node", "coalesce(component, first) AS component"
        )
        duplicates = exact_duplicates.unionByName(
            components.filter("node != component")
        ).distinct()
        duplicates = duplicates.selectExpr(
            "node.*", "component.doc_id AS kept_doc_id", "component.line AS kept_line"
        )
        return materialize(duplicates, "duplicate-lines")


def remove_lines(
    docs: DataFrame, lines: DataFrame, report_as: str | None = None
) -> DataFrame:
    """Remove ``lines`` (``doc_id``, ``line``) from the texts, preserving all rows and all other columns.

    Texts with nothing to remove, including nulls, are unchanged; removing every line leaves an empty string. If set,
    ``report_as`` names an output column that lists the removed line numbers.
    """
    removals = lines.groupBy("doc_id").agg(
        sort_array(collect_set("line")).alias("gone")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    # Wrap the split in a generator so Spark evaluates it once per text instead of once per line lookup.
    rows = rows.withColumn(
        "lines",
        explode(F.array(when(col("gone").isNotNull(), split("row.text", "\n")))),
    )
    cleaned = expr(
        "array_join(transform(array_except(sequence(0, size(lines) - 1), gone), line -> lines[line]), '\n')"
    )
    row = col("row").withField("text", coalesce(cleaned, "row.text"))
    if report_as:
        row = row.withField(report_as, coalesce("gone", F.array()))
    return rows.select(row.alias("row")).select("row.*")


def _find_duplicates_and_candidates(
    texts: DataFrame, min_similarity: float, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicates (``node`` and its ``first`` occurrence) and candidate pairs among the distinct lines.

    The encoded words and the keys are the job's largest tables, so each is deleted as soon as it has been used.
    """
    with workspace(texts.sparkSession, "line-keys") as store_keys:
        with workspace(texts.sparkSession, "line-codes") as store_codes:
            blocks, exact_duplicates = deduplicate_exact_lines(texts, store_codes)
            exact_duplicates, index = store(exact_duplicates), build_line_index(
                blocks, min_similarity, store_keys
            )
        return exact_duplicates, find_candidate_pairs(index, store)


def _build_buckets(pairs: DataFrame) -> DataFrame:
    """Assign both lines of each pair to a ``bucket`` keyed by the first line, which is emitted once per pair.

    Near-duplicates share most of their many keys, so this groups them into a few buckets instead of one per key.
    """
    return pairs.selectExpr(
        "concat(first_id, ':', first_line) AS bucket",
        "inline(array(struct(first_id AS doc_id, first_line AS line), struct(doc_id, line)))",
    )


def _with_words(held: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the words of only the bucketed lines in ``held`` and return them as members of one region per bucket."""

    def tokenize(chunk: pa.LargeStringArray) -> dict[str, object]:
        lines = normalise_lines(chunk)
        weights = -(-np.diff(lines.bounds) // _WORDS_PER_WEIGHT)
        return {TEXT_INDEX: lines.texts, "words": lines.words(), "weight": weights}

    candidates = held.groupBy("doc_id", "line").agg(
        collect_set("bucket").alias("buckets")
    )
    candidates = candidates.groupBy("doc_id").agg(
        collect_list(struct("line", "buckets")).alias("wanted")
    )
    split_texts = texts.join(candidates, "doc_id").select(
        "doc_id", "wanted", split("text", "\n").alias("lines")
    )
    lines = split_texts.select("doc_id", "lines", inline("wanted")).select(
        struct("doc_id", "line").alias("node"),
        "buckets",
        get("lines", "line").alias("text"),
    )
    return map_texts(lines, tokenize, "words binary, weight long").selectExpr(
        "explode(buckets) AS region", "node", "words", "weight", "0L AS mask"
    )


def _find_verified_edges(
    members: DataFrame, min_similarity: float, max_weight: int, store: Materializer
) -> DataFrame:
    """Return enough verified edges to span the connected components of each bucket.

    An oversized bucket consists mostly of variants of one line. Its lines are first compared with a single pivot, and
    those that match need not be compared with each other. The remaining pairs are compared in tiles.
    """
    # Oversized buckets are rare. Materializing them as a small table lets Spark select their lines without a shuffle.
    hot_buckets = store(
        find_pending_regions(members).filter(col("region_weight") > max_weight)
    )
    if hot_buckets.isEmpty():
        return _verify_candidates(members, min_similarity)

    @arrow_udf("boolean")
    def matches_pivot(lines: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(
            map(_unpack_words, lines.to_pylist()),
            map(_unpack_words, pivots.to_pylist()),
        )
        return pa.array(
            [are_similar(line, pivot, min_similarity) for line, pivot in pairs],
            pa.bool_(),
        )

    hot_members, regular_members = (
        members.join(hot_buckets, "region", how) for how in ("left_semi", "left_anti")
    )
    pivots = store(
        hot_members.groupBy("region").agg(
            F.min(struct("node", "words")).alias("leader")
        )
    )
    flagged = members.join(pivots, "region").withColumn(
        "mask", matches_pivot("words", "leader.words").cast("long")
    )
    flagged = store(flagged.withColumn("leader", col("leader.node")))
    pivot_edges = flagged.filter("mask = 1").select("node", "leader")
    return pivot_edges.union(
        _verify_candidates(
            regular_members.unionByName(
                split_into_tiles(flagged.drop("leader"), max_weight, store)
            ),
            min_similarity,
        )
    )


def _verify_candidates(members: DataFrame, min_similarity: float) -> DataFrame:
    """Verify candidates per region, linking each line directly to its component's first line to avoid long chains."""

    def find_spanning_edges(bucket: list) -> Iterator[tuple]:
        _, nodes, lines, masks = zip(*bucket)
        words = list(map(_unpack_words, lines))
        if len(bucket) == 2:
            if not masks[0] & masks[1] and are_similar(*words, min_similarity):
                yield nodes
            return
        roots = np.arange(len(bucket))
        masks = np.array(masks)
        for i, candidates in find_match_candidates(lines, min_similarity):
            candidates = candidates[masks[candidates] & masks[i] == 0]
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if are_similar(words[i], words[j], min_similarity):
                    root, other_root = sorted((roots[i], roots[j]))
                    roots[roots == other_root] = root
                    candidates = candidates[roots[candidates] != root]
        yield from (
            (nodes[i], nodes[root])
            for i, root in enumerate(roots.tolist())
            if i != root
        )

    members = members.select("region", "node", "words", "mask")
    return map_regions(
        members, find_spanning_edges, f"node {_LINE_ID_TYPE}, other {_LINE_ID_TYPE}"
    )


def _unpack_words(words: bytes) -> array:
    return array("q", words)
