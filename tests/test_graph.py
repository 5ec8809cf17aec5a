import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.operators import overlap
from fleetlens.operators.graph import find_connected_components
from fleetlens.operators.kernels import union_sets
from fleetlens.operators.overlap import find_overlap_components
from tests import brute_force
from tests.helpers import collect_sorted


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_batched_union_find_matches_brute_force(edges):
    roots = np.arange(31)
    for batch in np.array_split(np.array(edges, np.int64).reshape(-1, 2), 3):
        union_sets(roots, *batch.T)
    expected = brute_force.components(edges)
    assert roots.tolist() == [expected.get(node, node) for node in range(31)]


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(-400, 0), 400)))
    star_edges = [(2**62, 2**62 + leaf) for leaf in range(1, 300)]
    random_edges = [(rng.randrange(300), rng.randrange(300, 600)) for _ in range(250)]
    edges = chain_edges + star_edges + random_edges
    dirty_edges = [
        (None, 5),
        (900, 900),
        *edges[:20],
        *(edge[::-1] for edge in edges[:20]),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges + dirty_edges, "a long, b long")
    )
    assert collect_sorted(components_df) == sorted(
        brute_force.components(edges).items()
    )


@pytest.mark.parametrize("block_items", [30, 100_000])
def test_overlap_components_match_brute_force(spark, block_items):
    rng = random.Random(9)
    members = [2**60 + offset for offset in range(150)]
    group_names = ["", "big", "big", "big", "é", "small"]
    groups = {
        member: set(rng.choices(group_names, k=rng.randrange(3))) for member in members
    }
    items = {member: set(rng.sample(range(40), rng.randrange(9))) for member in members}
    for member in members[:50]:
        items[member] |= set(rng.sample(range(100, 104), 3))
    for member in members[50:53]:
        groups[member], items[member] = {"big", ""}, set(rng.sample(range(40), 35))
    for member in members[53:56]:
        groups[member], items[member] = {"apart"}, {1, 2, 3, member % 2 + 4}
    for member, duplicate in zip(members[45:52], members[140:]):
        groups[duplicate], items[duplicate] = groups[member], items[member]
    edges = [
        (left, right)
        for left, right in combinations(members, 2)
        if groups[left] & groups[right] and len(items[left] & items[right]) >= 3
    ]
    degrees = Counter(member for edge in edges for member in edge)
    components = brute_force.components(edges)

    def flatten_to_df(sets: dict, schema: str):
        return spark.createDataFrame(
            [(member, value) for member in sets for value in sets[member]] * 2, schema
        )

    components_df = find_overlap_components(
        flatten_to_df(groups, "member long, group string"),
        flatten_to_df(items, "member long, item long"),
        3,
        block_items,
    )
    assert len(set(components.values())) > 1
    assert collect_sorted(components_df) == sorted(
        (member, degrees[member], components[member]) for member in degrees
    )


def test_tile_size_is_bounded_under_group_and_member_skew(spark, monkeypatch):
    members_df = spark.range(3001).selectExpr("id AS member", "'depot' AS group")
    common_items_df = members_df.selectExpr(
        "member", "explode(array(-1L, -2L, -3L)) AS item"
    )
    skewed_items_df = spark.range(6000).selectExpr(
        "explode(array(id % 600, 3000L)) AS member", "id AS item"
    )
    tile_dfs = []
    original_cut_into_tiles = overlap.cut_into_tiles

    def spy_cut_into_tiles(*args):
        tile_dfs.append(original_cut_into_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(overlap, "cut_into_tiles", spy_cut_into_tiles)
    components_df = find_overlap_components(
        members_df, common_items_df.union(skewed_items_df), 3, block_items=1000
    )
    assert collect_sorted(components_df) == [
        (member, 3000, 0) for member in range(3001)
    ]
    tile_sizes = [
        size
        for *_, size in tile_dfs[0].groupBy(overlap.BLOCK_PAIR_KEY).count().collect()
    ]
    assert (len(tile_sizes), max(tile_sizes) < 2100) == (36, True)
