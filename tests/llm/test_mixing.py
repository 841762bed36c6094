"""Mixture plans: quotas, least repetition, and what is taken of each document."""

import itertools
import random

from pyspark.sql import functions as F

from jewelbox.llm.mixing import mix, route, source_targets


def test_targets_stop_at_twice_the_size_and_share_the_rest():
    got = source_targets({"b": 100, None: 1000, "a": 100})
    assert got == {"a": 200, "b": 200, None: 1400}  # 1800 in all; a and b are full
    assert source_targets({}) == {} and source_targets({None: 0}) == {None: 0}
    assert source_targets({"a": 10, "b": 10}, (1, 1)) == {"a": 15, "b": 15}


def test_flow_repeats_as_little_as_any_split_of_small_patterns():
    rng = random.Random(2)
    for _ in range(60):
        patterns = [(s, rng.randint(1, 3)) for s in (("a",), ("b",), ("a", "b"), ("b", "c"))]
        quotas = {s: rng.randint(0, 5) for s in "abc"}
        used = route(patterns, quotas)
        cost = lambda u: sum(sum(i // size for i in range(n)) for n, (_, size) in zip(u, patterns))

        def filled(u):  # most words that the sources can draw from u
            a, b, ab, bc = u
            return max(min(quotas["a"], a + x) + min(quotas["b"], b + ab - x + y) + min(quotas["c"], bc - y)
                       for x in range(ab + 1) for y in range(bc + 1))

        every = [u for u in itertools.product(*(range(2 * size + 1) for _, size in patterns)) if filled(u) == sum(u)]
        most = max(map(sum, every))
        assert sum(used) == most and filled(used) == most
        assert cost(used) == min(cost(u) for u in every if sum(u) == most)


def test_taken_words_meet_the_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 900])), rng.choice(["a", "b", "c", None]), "clash") for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, "a", ""), (None, "x y", "b", "")],
                                 "doc_id long, text string, source string, taken string")
    mixed = mix(docs, F.array("source"))
    got = mixed.collect()
    assert len(got) == 402 and all(0 <= r.taken <= 2 * r.size for r in got)
    for s in ("a", "b", "c", None):
        own = [r for r in got if r.source == s]
        assert own[0].source_sizes == [sum(r.size for r in own)]
        assert abs(sum(r.taken for r in own) - own[0].targets[0]) <= 1
        assert sum(r.taken % max(1, r.size) != 0 for r in own) <= 1
    again = {r.doc_id: r.taken for r in mix(docs.repartition(7), F.array("source")).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_overlapping_sources_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", ["x", "y"]), (2, "c d", ["y", "x", "x"]), (3, "e", None), (4, "f", [])],
                                 "doc_id long, text string, sources array<string>")
    got = {r.doc_id: (r.mixed_sources, r.size) for r in mix(docs, F.col("sources")).collect()}
    assert got == {1: (["x", "y"], 2), 2: (["x", "y"], 2), 3: ([None], 1), 4: ([None], 1)}
    assert mix(docs.limit(0), F.col("sources")).collect() == []
