from __future__ import annotations

from revspan.operators.links import connected_components


def test_chain_star_and_repeats(spark):
    chain = [(i, i + 1) for i in range(50)]
    star = [(100 + i, 100) for i in range(1, 40)]
    edges = spark.createDataFrame([*chain, *star, *star, (7, 7), (300, 300)], "a long, b long")
    found = {r["vertex"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {100 + i: 100 for i in range(1, 40)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
