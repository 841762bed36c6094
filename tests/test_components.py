"""Connected components checked against union-find."""

import random

from jewelbox.operators import components
from jewelbox.operators.components import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long path
    pairs += chain + [(n, n) for n in nodes[:5]]
    edges = spark.createDataFrame(pairs + [("n000", None)], "src string, dst string")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    want = _union_find(pairs)
    assert got == {n: want[n] for n in got} and set(got) == set(want)


def test_long_chain_of_falling_names_is_one_component_in_few_rounds(spark, monkeypatch):
    stored = []
    keep = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: stored.append(name) or keep(df, name))
    edges = spark.createDataFrame([(200 - i, 199 - i) for i in range(200)], "src long, dst long")
    got = connected_components(edges).collect()
    assert len(got) == 201 and {r.label for r in got} == {0}
    assert stored.count("graph-picks") < 20


def test_an_edge_is_stored_once_whatever_its_directions(spark, monkeypatch):
    stored = []
    keep = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: stored.append((name, keep(df, name))) or stored[-1][1])
    got = connected_components(spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 2)], "src long, dst long"))
    assert {tuple(r) for r in got.collect()} == {(1, 1), (2, 1), (3, 1)}
    assert sorted(map(tuple, stored[0][1].collect())) == [(1, 2), (2, 3)]


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []
