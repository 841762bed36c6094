"""Nearest neighbours against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from jewelbox.llm.nearest import nearest_neighbours, scan

SCHEMA = "vec_id long, embedding array<float>, query string"


def brute(vectors, q, k):
    far = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q)
    return [i for _, i in far[:k]]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(3000, 32)).astype(np.float32).astype(float))}
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in vectors.items()], SCHEMA)
    got = nearest_neighbours(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11)) * 30
    assert all(abs(r.score - np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])) < 1e-12 for r in got)
    found = sum(r.vec_id in brute(vectors, r.query_id, 10) for r in got)
    assert found / len(got) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100, [0.0, 2.0]), (101, None), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]),
            (104, [None, 1.0]), (105, [1.0]), (None, [1.0, 0.0]), (100, [0.0, 2.0]), (200, [float("inf"), 0.0])]
    df = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    got = nearest_neighbours(df, F.col("vec_id") % 100 == 0, visited=1.0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(1, 11)] + [(100, i) for i in range(10)]
    assert {r.score for r in got if r.query_id == 0} == {0.0}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0], ""), (1, [3.0], "")], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def test_a_bound_from_another_list_spares_most_columns_and_loses_nothing():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            got = np.asarray(super().__getitem__(at))
            Counted.read += got.size
            return got

    rng = np.random.default_rng(3)
    vectors, lost, total = rng.normal(size=(20000, 64)), 0, 0
    ids = np.arange(len(vectors))
    for q in range(20):
        near, far = scan(vectors[q], vectors[q], vectors[:2000], vectors[:2000], ids[:2000], q, 10)
        got, _ = scan(vectors[q], vectors[q], vectors[2000:], vectors[2000:].view(Counted), ids[2000:], q, 10, far[-1])
        want = {i for i in brute(dict(enumerate(vectors)), q, 10) if i >= 2000}
        lost, total = lost + len(want - {*got}), total + len(want)
    assert lost <= 0.02 * total and Counted.read < 0.7 * 20 * vectors[2000:].size
