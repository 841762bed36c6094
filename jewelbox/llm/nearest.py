"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are rotated at random, so that any few dimensions tell about as much
as any others, and filed under the nearest of a few hundred centres. A query
visits the lists with the nearest centres, the nearest one first: what it
finds there bounds the search of all others. Within a list, distances grow
column block by column block; after each, a hypothesis test on the partial
distance drops candidates that are very unlikely to end among the nearest.
Those that remain are measured exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from jewelbox.session import materialize

SAMPLE = 20_000  # vectors the centres are fitted on
VISITED = 0.75  # share of lists a query visits
COLUMNS = 8  # dimensions added between two tests
CAUTION = 3.0  # standard deviations by which a partial distance may exceed that of a neighbour
CELL = 8192  # vectors of a list scanned by one task at a time


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of the rows of ``sample``, which come in random order."""
    centres = sample[:lists].copy()
    for _ in range(rounds):
        own = _closest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        count = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(count, sums / np.maximum(count, 1), centres)
    return centres


def _centre_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * rows @ centres.T


def _closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_centre_distances(rows[i:i + 4096], centres).argmin(axis=1) for i in range(0, len(rows), 4096)])


def scan(query: np.ndarray, rotated_query: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, ids: np.ndarray,
         own: int, k: int, bound: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the nearest ``k`` rows but ``own``, nearest first, ties to smaller ids.

    Rows farther than ``bound`` may be left out.
    """
    left = np.flatnonzero(ids != own)
    exact = lambda rows: np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
    if len(left) > 4 * k or bound < np.inf:
        limit = bound ** 2
        if limit == np.inf:
            # the k-th of a first few distances is as far as a neighbour can be
            limit = np.partition(exact(left[:4 * k]), k - 1)[k - 1] ** 2
        width, partial = rotated.shape[1], np.zeros(len(left))
        for done in range(0, width, COLUMNS):
            upto = min(done + COLUMNS, width)
            partial = partial + ((rotated[left, done:upto] - rotated_query[done:upto]) ** 2).sum(axis=1)
            # after a random rotation, the share of a squared distance in some dimensions has a beta distribution
            slack = 1 + CAUTION * (2 * (width - upto) / (upto * (width + 2))) ** 0.5 + 1e-9
            keep = partial * width / upto <= limit * slack + 1e-12
            left, partial = left[keep], partial[keep]
    far = exact(left)
    order = np.lexsort((ids[left], far))[:k]
    return ids[left][order], far[order]


def _search(batches: Iterator[pd.DataFrame], rotation: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Scan each cell's vectors, which come first, for each of its queries."""
    cell, parts, block = None, [], None
    for batch in batches:
        for key, rows in batch.groupby(["list", "part"], sort=False):
            if key != cell:
                cell, parts, block = key, [], None
            stored = rows[~rows["query"]]
            if len(stored):
                parts.append((stored["vec_id"].to_numpy(), np.stack(stored["vector"]).astype(float)))
            asked = rows[rows["query"]]
            if not len(asked) or not parts:
                continue
            if block is None:
                ids, vectors = (np.concatenate(x) for x in zip(*parts))
                block = ids, vectors, np.ascontiguousarray(vectors @ rotation)
            ids, vectors, rotated = block
            found = []
            for q, vector, bound in zip(asked["vec_id"], asked["vector"], asked["bound"]):
                vector = np.asarray(vector, float)
                near, far = scan(vector, vector @ rotation, vectors, rotated, ids, q, k, bound)
                found.append(pd.DataFrame({"query_id": q, "vec_id": near, "score": far}))
            yield pd.concat(found)


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 10, visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest other vectors of every row where ``queries`` holds.

    ``embeddings`` needs vec_id (long) and embedding (array of numbers).
    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance,
    nearest first and ties to the smaller vec_id; fewer than ``k`` where there
    are fewer others. Rows take no part if vec_id is null or the vector is null,
    zero, of another length than most, or holds a null or non-finite number;
    of rows that share a vec_id the one with the smallest vector does. Every
    row is indexed. Of equal vectors only the k + 1 smallest ids can be among
    the nearest of anything, and only they are searched.
    """
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                              F.col("embedding").cast("array<double>").alias("vector"), queries.alias("query"))
            .where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count()
    usual = lengths.agg(F.max(F.struct("count", "n")).alias("m")).first().m
    if usual is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = materialize(rows.where(F.size("vector") == usual.n)
                       .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")), "vectors")

    drawn = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["vector"]
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(usual.n, usual.n)))[0]
    sample = np.stack(drawn).astype(float)
    lists = int(min(256, max(1, len(sample) ** 0.5)))
    shared = rows.sparkSession.sparkContext.broadcast((fit_centres(sample, lists), rotation))
    visits = max(1, int(np.ceil(lists * visited)))

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(_closest(np.stack(vectors).astype(float), shared.value[0]) if len(vectors) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def nearby(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        far = _centre_distances(np.stack(vectors).astype(float), shared.value[0])
        return pd.Series(list(np.argsort(far, axis=1)[:, :visits].astype(np.int32)))

    among = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("n", F.row_number().over(among)).where(F.col("n") <= k + 1)
    filed = materialize(distinct.select("vec_id", "vector", home("vector").alias("list")), "vector-lists")
    parts = filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))
    stored = filed.join(F.broadcast(parts), "list").select(  # at most 256 rows
        "list", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.lit(False).alias("query"), "vec_id", "vector",
        F.lit(None).cast("double").alias("bound"))
    asked = rows.where("query").select("vec_id", "vector", nearby("vector").alias("lists"))

    def search(queries: DataFrame) -> DataFrame:
        """What the queries, each with a list and a bound, find there."""
        placed = (queries.join(F.broadcast(parts), "list")
                  .select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                          F.lit(True).alias("query"), "vec_id", "vector", "bound"))
        return (stored.unionByName(placed).repartition("list", "part").sortWithinPartitions("list", "part", "query")
                .mapInPandas(lambda b: _search(b, shared.value[1], k), "query_id long, vec_id long, score double"))

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    first = materialize(ranked(search(asked.select("vec_id", "vector", F.element_at("lists", 1).alias("list"),
                                                   F.lit(float("inf")).alias("bound")))), "vector-first")
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    others = (asked.join(bounds, "vec_id", "left")
              .select("vec_id", "vector", F.explode(F.slice("lists", 2, visits)).alias("list"),
                      F.coalesce("bound", F.lit(float("inf"))).alias("bound")))
    return ranked(first.drop("rank").unionByName(search(others))).select("query_id", "rank", "vec_id", "score")
