"""Mixing of overlapping sources to target weights, as a minimum-cost flow.

Documents are summed by membership pattern, the set of sources they belong
to. Each pattern offers its words once free of cost and again at a cost that
rises with every repeat; the flow routes them to the sources' quotas at least
cost, which repeats as little as possible. The documents of a pattern are then
taken in a seeded order until its share of the flow is reached.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from jewelbox.session import materialize

WEIGHTS = (5, 2, 1)


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = 1.5, most: int = 2) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in order of code points, null last, take ``weights`` in turn and
    split ``share`` times the sum of all sizes by them. None is asked for more
    than ``most`` times its size; what that leaves goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), names, {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: float(most * sizes[s]) for s in over}
        left -= sum(out[s] for s in over)
        open_ = [s for s in open_ if s not in out]
    return out


def route(patterns: list[tuple[tuple, int]], quotas: dict[str | None, int], most: int = 2) -> list[int]:
    """Words to take of each (sources, size) pattern at least repetition.

    Successive shortest paths: each source in turn is filled over the cheapest
    chain of patterns, which may hand a pattern's words over from another
    source that has other patterns to draw on. The r-th use of a pattern's
    words costs r - 1.
    """
    of = defaultdict(list)
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            of[s].append(p)
    used = [0] * len(patterns)
    sent: dict[tuple[int, str | None], int] = defaultdict(int)
    for source, quota in quotas.items():
        while quota > 0:
            best, back, heap, n = {source: 0}, {}, [(0, 0, source)], 0
            end, cheapest = None, None
            while heap:
                cost, _, s = heapq.heappop(heap)
                if cost > best[s] or cheapest is not None and cost >= cheapest:
                    continue
                for p in of[s]:
                    size = patterns[p][1]
                    if used[p] < most * size and (cheapest is None or cost + used[p] // size < cheapest):
                        cheapest, end = cost + used[p] // size, (s, p)
                    for other in patterns[p][0]:
                        if other != s and sent[p, other] and cost < best.get(other, cost + 1):
                            best[other], back[other], n = cost, (s, p), n + 1
                            heapq.heappush(heap, (cost, n, other))
            if end is None:
                break
            s, p = end
            amount = min(quota, patterns[p][1] * (used[p] // patterns[p][1] + 1) - used[p])
            chain, at = [], s
            while at != source:
                chain.append((at, *back[at]))
                at = back[at][0]
            amount = min([amount, *(sent[q, a] for a, _, q in chain)])
            used[p] += amount
            sent[p, s] += amount
            for a, b, q in chain:
                sent[q, a] -= amount
                sent[q, b] += amount
            quota -= amount
    return used


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(documents: DataFrame, sources: Column, weights=WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """How many words of each document a mixture takes.

    ``documents`` needs doc_id and text; ``sources`` gives each row's array of
    source names, where null is a source like any other and a null or empty
    array stands for it. Returns every row and column, plus size (words),
    mixed_sources (distinct, sorted), source_sizes and targets (words there and
    words wanted, in the order of mixed_sources) and taken, which replace
    columns of those names. A document is taken 0 to ``most`` times whole,
    but for one of each pattern that fills up the rest with its first words.
    The order depends on doc_id and ``seed`` alone, so a rerun takes the same.

    Only sums per pattern reach the driver.
    """
    members = F.array_sort(F.array_distinct(F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = (documents.withColumns({"__members": members, "__size": word_count(F.col("text").cast("string")),
                                    "__place": F.struct(F.shiftrightunsigned(order, 52).alias("slice"),
                                                        order.alias("order"), F.col("doc_id").alias("doc"))})
             .withColumn("__pattern", F.to_json(F.struct("__members")))
             .drop("size", "mixed_sources", "source_sizes", "targets", "taken"))
    narrow = materialize(sized.select("__members", "__pattern", "__place", "__size"), "mix-sizes")
    slices = materialize(narrow.groupBy("__pattern", "__place.slice").agg(
        F.sum("__size").alias("words"), F.first("__members").alias("members")), "mix-slices")
    patterns = slices.groupBy("__pattern").agg(F.first("members").alias("members"), F.sum("words").alias("words")).collect()

    sizes: dict[str | None, int] = defaultdict(int)
    for row in patterns:
        for s in row.members:
            sizes[s] += row.words
    targets = source_targets(sizes, weights, share, most)
    full = [r for r in patterns if r.words]
    used = dict(zip([r["__pattern"] for r in full],
                    route([(tuple(r.members), r.words) for r in full], {s: round(t) for s, t in targets.items()}, most)))
    rests = documents.sparkSession.createDataFrame(
        [(r["__pattern"], used[r["__pattern"]] % r.words) for r in full], "__pattern string, __rest long")

    # where the rest of each pattern ends: first the slice, then the document in it
    in_order = Window.partitionBy("__pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (slices.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
            .join(rests, "__pattern").where("before < __rest and __rest <= before + words")
            .select("__pattern", "slice", "before", "__rest"))
    within = Window.partitionBy("__pattern").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    cut = (narrow.select("__pattern", "__place", "__size", "__place.slice").join(last, ["__pattern", "slice"])
           .withColumn("before", F.col("before") + F.coalesce(F.sum("__size").over(within), F.lit(0)))
           .where("before < __rest and __rest <= before + __size")
           .groupBy("__pattern").agg(F.min(F.struct("__place", (F.col("__rest") - F.col("before")).alias("part"))).alias("cut")))
    cuts = {r["__pattern"]: r.cut for r in cut.collect()}

    place = narrow.schema["__place"].dataType
    plan = documents.sparkSession.createDataFrame(
        [(r["__pattern"], used.get(r["__pattern"], 0) // max(1, r.words), cuts.get(r["__pattern"]),
          [sizes[s] for s in r.members], [float(targets[s]) for s in r.members]) for r in patterns],
        StructType([StructField("__pattern", StringType()), StructField("__times", LongType()),
                    StructField("__cut", StructType([StructField("place", place), StructField("part", LongType())])),
                    StructField("source_sizes", ArrayType(LongType())), StructField("targets", ArrayType(DoubleType()))]))
    rest = (F.when(F.col("__place") < F.col("__cut.place"), F.col("__size"))
            .when(F.col("__place") == F.col("__cut.place"), F.col("__cut.part")).otherwise(0))
    return (sized.join(F.broadcast(plan), "__pattern")  # a row per pattern, as the driver has held already
            .withColumn("taken", F.col("__times") * F.col("__size") + rest)
            .withColumnsRenamed({"__size": "size", "__members": "mixed_sources"})
            .drop("__pattern", "__place", "__times", "__cut"))
