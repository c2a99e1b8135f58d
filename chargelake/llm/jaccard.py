"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Unrelated texts are all at a distance of nearly 1 from each other, so pivots cannot separate them and each would be
replicated to every boundary window. The corpus is therefore first partitioned into candidate blocks such that no
similar pair spans two blocks. Distances do vary within a block, and all similar pairs are found there: pivots define
Voronoi cells, documents in the window around a cell boundary are replicated, and cells are split recursively, by
Spark while they are too large for one task and then locally within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from chargelake.llm.components import connected_components
from chargelake.llm.regions import map_regions, find_pending_regions, split_into_tiles
from chargelake.llm.shingles import compute_partition_signatures, build_shingle_sets
from chargelake.llm.texts import TEXT_INDEX, binary_slices, map_texts, segment_digests
from chargelake.llm.voronoi import MAX_CELL_SHARE, MAX_LEVELS, SAMPLE_SIZE, JaccardSpace
from chargelake.session import using_settings
from chargelake.sources.scratch import Materializer, materialize, workspace

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_REGION_DOCS = 2000

# A document with more shingles than this is weighted as several, so long documents cannot exhaust a task's memory.
_SHINGLES_PER_WEIGHT = 2000

# Few texts belong to a candidate block. When their ids come from a filtered table whose size Spark has checked, it can
# prune the other texts with a runtime Bloom filter before the shuffle.
_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}

_MEMBER_SCHEMA = "region string, node long, copies long, shingles binary, weight long, mask long, parent_weight long"


@dataclass(frozen=True)
class _JoinConfig:
    width: int
    threshold: Fraction
    every_link: bool
    max_weight: int


def group_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    count_links: bool = False,
    max_region_docs: int = MAX_REGION_DOCS,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a similarity of at least ``min_similarity``.

    Each document is represented by its set of ``shingle_words``-word shingles, after splitting on ASCII whitespace
    and lowercasing A to Z; a shorter text is a single shingle. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id in the component. There are no false negatives. ``count_links`` adds
    ``n_links``, the number of documents that each links to directly; unlike grouping alone, this requires comparing
    near-duplicates pairwise.

    A text that is null or has no words has no shingles and no links. Rows with the same id must be duplicates and
    count as one document. Rows with a null id are dropped. ``max_region_docs`` limits the work per task and does not
    affect the result.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    config = _JoinConfig(
        shingle_words,
        Fraction(min_similarity).limit_denominator(10**6),
        count_links,
        max_region_docs,
    )
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text").filter(
        col("node").isNotNull()
    )

    with workspace(docs.sparkSession, "jaccard") as store:
        doc_digests, canonical_docs, candidate_edges = _generate_candidates(
            texts, config, store
        )
        blocks = store(
            connected_components(candidate_edges, store).join(
                canonical_docs.drop("digest"), "node"
            )
        )
        with using_settings(docs.sparkSession, _BLOOM_FILTER_CONF):
            members = store(
                _build_region_members(texts, blocks.filter("copies > 0"), config)
            )
        matches = reduce(DataFrame.unionByName, _join_regions(members, config, store))
        groups = canonical_docs.join(
            connected_components(matches.select("node", "root"), store), "node", "left"
        )

        columns = [coalesce("component", "node", "doc_id").alias("component_id")]
        if count_links:
            groups = groups.join(
                matches.groupBy("node").agg(F.sum("partners").alias("partners")),
                "node",
                "left",
            )
            columns.append(
                expr("coalesce(partners, 0) + coalesce(copies - 1, 0)").alias("n_links")
            )
        grouped_docs = doc_digests.withColumnRenamed("node", "doc_id").join(
            groups, "digest", "left"
        )
        return materialize(
            grouped_docs.select("doc_id", "n_shingles", *columns), "similar-documents"
        )


def drop_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_similar_documents`, with all its columns.

    Joins against the ids that have rows to drop rather than all retained ids, so the texts are not shuffled as long
    as there are few such ids.
    """
    docs = docs.filter(col("doc_id").cast("long").isNotNull())
    row_counts = docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    ids = row_counts.join(
        group_similar_documents(docs, shingle_words, min_similarity), "doc_id"
    )
    ids = ids.filter("doc_id != component_id OR n_rows > 1").selectExpr(
        "doc_id", "doc_id = component_id AS is_first"
    )
    duplicate_ids = materialize(ids.hint("rebalance"), "losing-ids")
    repeated_canonical_ids = materialize(
        duplicate_ids.filter("is_first").select("doc_id"), "repeated-ids"
    )
    deduplicated = docs.join(
        repeated_canonical_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return (
        docs.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
        .union(deduplicated)
        .to(docs.schema)
    )


def _generate_candidates(
    texts: DataFrame, config: _JoinConfig, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's shingle set digest, the canonical document per digest, and the candidate edges.

    The signature tables are the largest in the join, so each is deleted as soon as it is no longer needed.
    """
    with workspace(texts.sparkSession, "signatures") as store_signatures:
        with workspace(texts.sparkSession, "profiles") as store_profiles:
            profiles = store_profiles(_compute_signatures(texts, config))
            doc_digests = store(
                profiles.filter("is_own")
                .select("node", "n_shingles", "digest")
                .distinct()
            )
            non_empty = doc_digests.filter("n_shingles > 0")
            canonical_docs = store(
                non_empty.groupBy("digest").agg(
                    F.min("node").alias("node"), F.count("*").alias("copies")
                )
            )
            # Anti-join on the duplicates: they are the smaller set, so Spark can avoid shuffling the signatures.
            duplicates = store_profiles(
                non_empty.join(canonical_docs, "node", "left_anti").select("node")
            )
            signatures = store_signatures(
                profiles.drop("digest").join(duplicates, "node", "left_anti")
            )
        return (
            doc_digests,
            canonical_docs,
            store(_find_candidate_edges(signatures, store_signatures)),
        )


def _compute_signatures(texts: DataFrame, config: _JoinConfig) -> DataFrame:
    """Compute the size, digest and signatures of each shingle set. The much larger sets are not returned."""

    def profile_chunk(chunk: pa.LargeStringArray) -> dict[str, object]:
        hashes, bounds = build_shingle_sets(chunk, config.width)
        set_indices, columns = compute_partition_signatures(
            hashes, bounds, config.threshold
        )
        digests = segment_digests(hashes, bounds).take(set_indices)
        return {
            TEXT_INDEX: set_indices,
            "n_shingles": np.diff(bounds)[set_indices],
            "digest": digests,
            **columns,
        }

    output_schema = "n_shingles long, digest binary, is_own boolean, spare int, signatures array<long>"
    return map_texts(texts, profile_chunk, output_schema)


def _find_candidate_edges(signatures: DataFrame, store: Materializer) -> DataFrame:
    """Connect all potentially similar sets with edges from each node to the smallest node sharing a signature.

    Each set skips its most frequent signatures, so common boilerplate does not merge documents into one block.
    """
    exploded = signatures.select(
        "node", "is_own", "spare", explode("signatures").alias("signature")
    )
    stats = exploded.groupBy("signature").agg(
        F.count("*").alias("n_holders"), F.min("node").alias("first_holder")
    )
    shared = exploded.join(store(stats.filter("n_holders > 1")), "signature")
    frequency_window = Window.partitionBy("node", "is_own").orderBy(
        desc("n_holders"), "signature"
    )
    ranked = shared.withColumn("rank", dense_rank().over(frequency_window))
    return ranked.filter("rank > spare").select("node", "first_holder").distinct()


def _build_region_members(
    texts: DataFrame, blocks: DataFrame, config: _JoinConfig
) -> DataFrame:
    def shingle_chunk(chunk: pa.LargeStringArray) -> dict[str, object]:
        hashes, bounds = build_shingle_sets(chunk, config.width)
        return {
            "shingles": binary_slices(hashes, bounds),
            "weight": -(-np.diff(bounds) // _SHINGLES_PER_WEIGHT),
        }

    members = (
        texts.join(blocks, "node")
        .dropDuplicates(["node"])
        .selectExpr(
            "string(component) region",
            "node",
            "copies",
            "text",
            "0L mask",
            "bigint(NULL) parent_weight",
        )
    )
    return map_texts(members, shingle_chunk, "shingles binary, weight long").filter(
        "weight > 0"
    )


def _join_regions(
    members: DataFrame, config: _JoinConfig, store: Materializer
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``node``, a ``root`` in the same component, and a partial match count (``partners``)."""
    is_small = col("region_weight") <= config.max_weight
    for level in count():
        regions = store(find_pending_regions(members))
        weighted_members = members.join(regions, "region")
        yield store(
            _join_small_regions(weighted_members.filter(is_small), config, level)
        )
        if regions.filter(~is_small).isEmpty():
            return

        needs_tiling = coalesce(
            col("region_weight") > MAX_CELL_SHARE * col("parent_weight"), lit(False)
        )
        needs_tiling |= lit(level == MAX_LEVELS)
        to_tile, to_split = (
            weighted_members.filter(~is_small & cond)
            for cond in (needs_tiling, ~needs_tiling)
        )
        if not to_tile.isEmpty():
            yield store(
                _join_small_regions(
                    split_into_tiles(store(to_tile), config.max_weight, store),
                    config,
                    level,
                )
            )
        if to_split.isEmpty():
            return
        members = store(_split_large_regions(to_split, config, level, store))
        yield members.filter("root IS NOT NULL").selectExpr(
            "node", "root", "0L partners"
        )


def _join_small_regions(
    members: DataFrame, config: _JoinConfig, level: int
) -> DataFrame:
    def join_region(rows: list) -> Iterator[tuple]:
        _, nodes, copies, sets, masks = zip(*rows)
        roots, match_counts = JaccardSpace(
            sets, config.threshold, config.every_link
        ).join(np.array(masks), np.array(copies), level)
        for node, root, n_matches in zip(nodes, roots.tolist(), match_counts.tolist()):
            if n_matches or nodes[root] != node:
                yield node, nodes[root], n_matches

    members = members.select("region", "node", "copies", "shingles", "mask")
    return map_regions(members, join_region, "node long, root long, partners long")


def _split_large_regions(
    members: DataFrame, config: _JoinConfig, level: int, store: Materializer
) -> DataFrame:
    """Split large regions into Voronoi cells, processing each region in task-sized hash buckets.

    The region's sample is replicated to every bucket so that all buckets select the same pivots.
    """

    def split_bucket(rows: list) -> Iterator[tuple]:
        space = JaccardSpace(
            [row.shingles for row in rows], config.threshold, config.every_link
        )
        in_sample = np.array([row.in_sample for row in rows])
        masks = np.array([row.mask for row in rows])[~in_sample]
        for cell in space.split(
            np.flatnonzero(~in_sample), masks, np.flatnonzero(in_sample), level
        ):
            for member, mask, is_linked in zip(
                cell.members.tolist(), cell.masks.tolist(), cell.linked.tolist()
            ):
                row, root = rows[member], rows[cell.pivot].node if is_linked else None
                region = f"{row.region}.{cell.number}"
                yield region, row.node, row.copies, row.shingles, row.weight, mask, row.region_weight, root

    node_hash = xxhash64("node", lit(level))
    bucketed = members.withColumn(
        "share", pmod(node_hash, ceil(col("region_weight") / config.max_weight))
    )
    rank = row_number().over(Window.partitionBy("region").orderBy(node_hash, "node"))
    sample = store(
        members.withColumn("rank", rank).filter(col("rank") <= SAMPLE_SIZE).drop("rank")
    )
    replicas = bucketed.select("region", "share").distinct().join(sample, "region")
    buckets = bucketed.withColumn("in_sample", lit(False)).unionByName(
        replicas.withColumn("in_sample", lit(True))
    )
    return map_regions(
        buckets, split_bucket, f"{_MEMBER_SCHEMA}, root long", keys=("region", "share")
    )
