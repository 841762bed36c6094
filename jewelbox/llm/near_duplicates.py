"""Near-duplicate documents by an inverted join over MinHash coordinates.

Each distinct shingle set gets a signature of minimum hashes. Documents are
posted under every coordinate-value pair of their signature, and two of them
are candidates when they meet under enough of the ``COORDINATES`` pairs
(``matches_for``). Those collisions are never counted by merging all
posting lists: with the pairs of each signature in one global order, rarest
first, two documents with enough matches must already meet within a short
prefix, so only prefixes are posted and the long lists of common passages are
skipped. Every link is confirmed on the full shingle sets.

Large groups of copies stay cheap. Equal sets are one node; a list or cluster
too big for one task is compared in pairs of blocks; and each comparison skips
documents already known to be connected, so a group yields a spanning forest
of links rather than all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.llm.key_filter import key_filter
from jewelbox.llm.shingles import shingle_sets, signatures
from jewelbox.operators.components import connected_components
from jewelbox.session import materialize

COORDINATES = 48
MISSED = 2e-6  # share of the pairs right at the wanted similarity that may have too few matches
BLOCK_DOCS = 2048  # documents of a posting list compared in one task
BLOCK_SHINGLES = 1 << 20  # shingles of a candidate cluster held by one task, per side


def matches_for(percent: int) -> int:
    """The most matches that all but ``MISSED`` of the pairs with this similarity have.

    28 of 48 at 85 percent, which 1.8 in a million pairs miss, and 24 at 80 percent, which 0.8 in a million miss.
    """
    same, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += math.comb(COORDINATES, n) * same ** n * (1 - same) ** (COORDINATES - n)
        if fewer > MISSED:
            return n
    return COORDINATES


class Forest:
    """Union-find over positions 0..n-1 with vectorized lookups."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return up
            self.parent = up

    def root(self, a: int) -> int:
        while self.parent[a] != a:
            self.parent[a] = a = self.parent[self.parent[a]]
        return a

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _signed(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.iloc[at:at + 256]
            sets = list(shingle_sets(part["text"], width))
            full = [s for s in sets if len(s)]
            rows = signatures(full, COORDINATES).view(np.int64)
            at_row = iter(range(len(rows)))
            place = [next(at_row) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].array,
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                            for s in sets],
                "signature": [None if i is None else rows[i] for i in place],
                "marks": [None if i is None else rows[i].astype(np.uint16).tobytes() for i in place]})


def _collisions(batches: Iterator[pd.DataFrame], matches: int) -> Iterator[pd.DataFrame]:
    """A spanning forest of the pairs with enough matches, per run of equal posting lists.

    Rows come sorted by list. All lists of a batch are compared at once: step
    s matches every row with the one s places further in the same list.
    """
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rest[["list", "cell"]] != rest[["list", "cell"]].iloc[-1]).any(axis=1).to_numpy()
        cut = int(last.nonzero()[0][-1]) + 1 if last.any() else 0
        yield _matching_pairs(rest.iloc[:cut], matches)
        rest = rest.iloc[cut:]
    if rest is not None:
        yield _matching_pairs(rest, matches)


def _matching_pairs(rows: pd.DataFrame, matches: int) -> pd.DataFrame:
    found: list[tuple[int, int]] = []
    if len(rows):
        docs, node = np.unique(rows["doc"].to_numpy(), return_inverse=True)
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint16).reshape(len(rows), COORDINATES)
        group = rows.groupby(["list", "cell"], sort=False).ngroup().to_numpy()
        forest, step = Forest(len(docs)), 1
        near = np.arange(len(rows) - 1)
        while len(near := near[near + step < len(rows)]) and len(near := near[group[near] == group[near + step]]):
            roots = forest.roots()
            apart = near[roots[node[near]] != roots[node[near + step]]]
            for at in range(0, len(apart), 1 << 16):
                a = apart[at:at + (1 << 16)]
                for i in a[(marks[a] == marks[a + step]).sum(axis=1) >= matches]:
                    if forest.join(node[i], node[i + step]):
                        found.append((docs[node[i]], docs[node[i + step]]))
            step += 1
    return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _confirmed(batches: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    """A spanning forest of the true links within each block pair of a candidate cluster."""
    def rows():
        for batch in batches:
            yield from zip(batch["cluster"], batch["cell"], batch["doc"], batch["text"])

    found: list[tuple[int, int]] = []
    for _, group in groupby(rows(), key=lambda r: r[:2]):
        docs, texts = zip(*[r[2:] for r in group])
        found += _links(docs, list(shingle_sets(texts, width)), percent)
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")
            found = []
    yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _links(docs, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    order = [i for i in np.argsort([len(s) for s in sets], kind="stable") if len(sets[i])]
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    terms, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    forest, found, flag = Forest(len(docs)), [], np.zeros(len(terms), np.int32)
    for i in range(len(order) - 1):
        # sets are in order of size, so those large enough to fail on size alone are a suffix
        stop = int(np.searchsorted(sizes * percent, 100 * sizes[i], side="right"))
        roots = forest.roots()
        if stop <= i + 1 or (roots[i + 1:stop] == roots[i]).all():
            continue
        own = ids[ends[i] - sizes[i]:ends[i]]
        flag[own] = 1
        both = np.add.reduceat(flag[ids[ends[i]:ends[stop - 1]]], ends[i:stop - 1] - ends[i])
        flag[own] = 0
        union = sizes[i] + sizes[i + 1:stop] - both
        for j in np.flatnonzero(100 * both >= percent * union) + i + 1:
            if forest.join(i, int(j)):
                found.append((docs[order[i]], docs[order[j]]))
    return found


def _in_cells(rows: DataFrame, blocks, doc: str) -> DataFrame:
    """Repeat each row for every pair of blocks its group is compared in (one cell if one block)."""
    own = F.pmod(F.xxhash64(doc, F.lit("block")), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    # with two blocks or more, the cells (a, a) would only repeat what (a, b) compares
    pairs = F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(pairs, lambda c: F.floor(c / F.col("blocks")) != F.pmod(c, F.col("blocks"))))
    return rows.withColumn("blocks", blocks).withColumn("cell", F.explode(pairs)).drop("blocks")


def _candidate_clusters(signed: DataFrame, matches: int) -> DataFrame:
    """(node, label) clusters of distinct texts linked by enough signature matches."""
    nodes = materialize(
        signed.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
        .groupBy("set_key").agg(F.min_by(F.struct("signature", "marks"), "doc_id").alias("s"),
                                F.min("doc_id").alias("doc")).select("doc", "s.*"), "minhash-nodes")
    posted = (nodes.select("doc", F.posexplode("signature"))
              .select("doc", F.xxhash64("pos", "col").alias("list")))
    sizes = materialize(posted.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
                        .where(F.col("size") > 1), "minhash-lists")
    # a document sharing fewer than ``matches`` values has no partner; one sharing n meets
    # every partner within its n - matches + 1 rarest shared values
    prefixes = (posted.join(sizes, "list").groupBy("doc")
                .agg(F.sort_array(F.collect_list(F.struct("size", "list"))).alias("shared"))
                .where(F.size("shared") >= matches)
                .select("doc", F.inline(F.slice("shared", F.lit(1), F.size("shared") - matches + 1))))
    rows = materialize(prefixes, "minhash-prefixes").join(nodes.select("doc", "marks"), "doc")
    celled = _in_cells(rows, F.ceil(F.col("size") / BLOCK_DOCS), "doc")
    pairs = (celled.select("list", "cell", "doc", "marks")
             .repartition("list", "cell").sortWithinPartitions("list", "cell", "doc")
             .mapInPandas(lambda batches: _collisions(batches, matches), "src long, dst long"))
    return connected_components(pairs)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``documents`` needs doc_id (long) and text; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, its own included) and kept (true on
    that smallest one). A null, empty or wordless text has no shingles and is
    linked with nothing; a row without doc_id is kept, with a null component.
    Rows that repeat a doc_id are judged by their own texts. ``percent`` must be
    80 or more: less similar texts have so few matches that unrelated ones would be compared too.
    """
    if percent < 80:
        raise ValueError("near duplicates are found from 80 percent on")
    docs = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"),
                                              F.col("text").cast("string").alias("text"))
    signed = materialize(docs.mapInPandas(
        lambda batches: _signed(batches, width),
        "doc_id long, n_shingles long, set_key binary, signature array<long>, marks binary"), "minhash-signatures")
    clusters = materialize(_candidate_clusters(signed, matches_for(percent)), "minhash-clusters")

    sized = clusters.join(signed.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    weights = materialize(sized.groupBy("label").agg(F.sum("n_shingles").alias("weight")), "minhash-weights")
    members = materialize(clusters.join(weights, "label"), "minhash-members")
    grouped = docs.where(key_filter(members, "node")(F.col("doc_id")))
    texts = members.join(grouped, members["node"] == grouped["doc_id"]).select(
        F.col("label").alias("cluster"), F.col("node").alias("doc"), "text", "weight")
    celled = _in_cells(texts, F.ceil(F.col("weight") / BLOCK_SHINGLES), "doc")
    links = (celled.select("cluster", "cell", "doc", "text")
             .repartition("cluster", "cell").sortWithinPartitions("cluster", "cell")
             .mapInPandas(lambda batches: _confirmed(batches, width, percent), "src long, dst long"))
    linked = connected_components(links)

    # a set's documents share its component, whose smallest id is that of some set's first document
    own = signed.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull()) \
        .groupBy("set_key").agg(F.min("doc_id").alias("node"))
    heads = materialize(own.join(linked, "node", "left")
                        .select("set_key", F.coalesce("label", "node").alias("head")), "minhash-heads")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("head", "doc_id"))
    return (signed.join(heads, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
