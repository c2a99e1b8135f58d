"""Tests for connected components and the tiling that bounds the work per region."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

from chargelake.llm.components import connected_components
from chargelake.llm.regions import split_into_tiles
from chargelake.sources.scratch import workspace
from tests.builders import table
from tests.compare import collect_rows
from tests.llm.corpora import reference_connected_components


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(40)), *((199, leaf) for leaf in range(100, 150))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(70)]
    with workspace(spark, "test") as store:
        degenerate_edges = [(500, 500), (501, None), (None, None), *edges[:5]]
        actual = collect_rows(
            connected_components(
                table(spark, "a long, b long", edges + degenerate_edges), store
            )
        )
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(spark):
    masks = [0, 1, 2, 3] * 20
    members = [("hot", node, 1, mask) for node, mask in enumerate(masks)]
    region_df = table(
        spark, "region string, node long, weight long, mask long", members
    )
    with workspace(spark, "test") as store:
        tiled_rows = sorted(collect_rows(split_into_tiles(region_df, 10, store)))

    def count_candidate_pairs(rows):
        return Counter(
            (left[1], right[1])
            for left, right in combinations(rows, 2)
            if not left[3] & right[3]
        )

    tiles = [list(rows) for _, rows in groupby(tiled_rows, key=lambda row: row[0])]
    assert sum(map(count_candidate_pairs, tiles), Counter()) == count_candidate_pairs(
        members
    )
    assert max(map(len, tiles)) <= 20
