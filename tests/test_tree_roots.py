"""Roots of parent chains: long ones, circles, and trees that hang on a circle."""

from mentionlens.operators.graph import tree_roots


def test_long_chains_have_a_root_and_circles_none(spark):
    parents = {i: i - 1 for i in range(1, 5001)}                       # a chain of 5,000 down to 0
    parents |= {10_000 + i: 77 for i in range(50)}                     # replies to one node of the chain
    parents |= {20_000: 20_001, 20_001: 20_002, 20_002: 20_000}        # a circle
    parents |= {20_003: 20_001, 20_004: 20_003, 30_000: 30_000}        # a branch of it, and a node that is its own parent
    found = tree_roots(spark.createDataFrame(list(parents.items()), "id long, parent long"))
    want = {i: (0, i) for i in range(1, 5001)} | {10_000 + i: (0, 78) for i in range(50)}
    assert {r.id: (r.root, r.depth) for r in found.collect()} == want
    assert tree_roots(spark.createDataFrame([], "id long, parent long")).count() == 0
