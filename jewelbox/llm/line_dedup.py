"""Removal of lines that repeat across documents, with two Bloom filters.

One filter holds the hashes of lines seen in a document, the other those seen
in a second one. The filters are built per task and merged block by block: a
bit of the first filter that is set by two tasks is set in the second. A line
outside the second filter is surely in one document only and never leaves its
task; the others are confirmed by their digests, which also find the first
document of each.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.llm.key_filter import key_filter
from jewelbox.session import materialize

BITS_PER_LINE = 16
MAX_BITS = 1 << 29  # 64 MB; beyond 30 million lines the filters fill and more lines need confirming
BLOCK = 1 << 16  # bytes of a filter merged at a time
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, shortest: int) -> list[bytes | None]:
    """Per line its key, or None where the key is shorter than ``shortest`` characters."""
    if not text:
        return [None]
    # bytes.lower() folds A-Z alone
    return [key.encode("utf-8", "replace").lower() if len(key := line.strip(BLANKS)) >= shortest else None
            for line in text.split("\n")]


def _places(keys, bits: int) -> np.ndarray:
    """Two bit positions for each key."""
    h = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) * np.uint64(0x9E3779B1) & np.uint64(bits - 1)])


def _has(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def _add(table: np.ndarray, places: np.ndarray) -> None:
    flat = places.ravel()
    np.bitwise_or.at(table, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))


def _task_filters(batches: Iterator[pd.DataFrame], bits: int, shortest: int) -> Iterator[pd.DataFrame]:
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for batch in batches:
        for at in range(0, len(batch), 1000):
            keys = [k for text in batch["text"].iloc[at:at + 1000] for k in {*line_keys(text, shortest)} - {None}]
            if keys:
                places = _places(keys, bits)
                _, index, count = np.unique(places[0] << np.uint64(32) | places[1], return_index=True, return_counts=True)
                distinct = places[:, index]
                _add(twice, distinct[:, (count > 1) | _has(once, distinct)])
                _add(once, distinct)
    size = min(BLOCK, bits // 8)
    used = np.flatnonzero(once.reshape(-1, size).any(axis=1))
    for b in used:
        part = slice(b * size, (b + 1) * size)
        yield pd.DataFrame({"block": [b], "once": [zlib.compress(once[part], 1)], "twice": [zlib.compress(twice[part], 1)]})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the filters of all tasks, sorted by block, into the blocks of the second filter."""
    block, once, twice = None, None, None
    done = lambda: pd.DataFrame({"block": [block], "twice": [zlib.compress(twice, 1)]})
    for batch in batches:
        for b, o, t in zip(batch["block"], batch["once"], batch["twice"]):
            o, t = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (o, t))
            if b != block:
                if block is not None:
                    yield done()
                block, once, twice = b, np.zeros_like(o), np.zeros_like(o)
            twice |= t | once & o
            once |= o
    if block is not None:
        yield done()


def _repeat_filter(docs: DataFrame, shortest: int) -> np.ndarray:
    """The second filter over all lines of ``docs``."""
    breaks = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    lines = docs.agg(F.sum(breaks)).first()[0] or 0
    bits = min(MAX_BITS, 1 << max(16, int(lines * BITS_PER_LINE - 1).bit_length()))
    blocks = (docs.mapInPandas(lambda b: _task_filters(b, bits, shortest), "block int, once binary, twice binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInPandas(_merged, "block int, twice binary").toPandas())
    table = np.zeros(bits // 8, np.uint8)
    for b, t in zip(blocks["block"], blocks["twice"]):
        part = np.frombuffer(zlib.decompress(t), np.uint8)
        table[b * len(part):(b + 1) * len(part)] = part
    return table


def _digests(text: str, shortest: int) -> list[bytes | None]:
    return [k and hashlib.sha256(k).digest() for k in line_keys(text, shortest)]


def _suspects(batches: Iterator[pd.DataFrame], table: np.ndarray, shortest: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, digests = [], []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            keys = list({*line_keys(text, shortest)} - {None})
            if keys:
                hit = _has(table, _places(keys, len(table) * 8))
                digests += [hashlib.sha256(k).digest() for k, h in zip(keys, hit) if h]
                ids += [doc] * (len(digests) - len(ids))
        yield pd.DataFrame({"doc_id": ids, "line_key": digests})


def _cutter(shortest: int):
    @F.pandas_udf("text string, n_dropped long")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for text, gone in zip(texts, dropped):
            if text is None or gone is None:
                kept.append(text)
                counts.append(0)
                continue
            gone, lines = {*map(bytes, gone)}, text.split("\n")
            left = [line for line, key in zip(lines, _digests(text, shortest)) if key not in gone]
            kept.append("\n".join(left))
            counts.append(len(lines) - len(left))
        return pd.DataFrame({"text": kept, "n_dropped": counts})
    return cut


def drop_repeated_lines(documents: DataFrame, shortest: int = 10) -> DataFrame:
    """Keep each line only in the first document that holds it.

    Lines are compared without blanks at both ends and with A-Z lower-cased.
    One of at least ``shortest`` characters that occurs in several documents
    stays (with its repeats) in that of the smallest doc_id and leaves the
    others; all other lines stay as they are.

    Returns every row and column of ``documents`` with text replaced, plus
    n_lines (before dropping) and n_dropped, which replace columns of those
    names. A null or empty text is one empty line and stays as it is. Rows
    without doc_id keep all lines and claim none; rows that share a doc_id
    count as one document and lose the lines of an earlier one.
    """
    docs = in_small_batches(documents).where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_repeat_filter(docs, shortest))
    suspects = materialize(docs.mapInPandas(lambda b: _suspects(b, shared.value, shortest),
                                            "doc_id long, line_key binary"), "line-suspects")
    firsts = materialize(suspects.groupBy("line_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .where("first < last").select("line_key", "first"), "line-firsts")
    dropped = materialize(suspects.join(firsts, "line_key").where("doc_id > first")
                          .groupBy(F.col("doc_id").alias("__doc"))
                          .agg(F.collect_set("line_key").alias("__dropped")), "line-drops")

    lines = F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(1)).cast("long")
    counted = documents.drop("n_lines", "n_dropped").withColumn("n_lines", lines)
    # only documents that lose lines take part in the join
    touched = F.coalesce(key_filter(dropped, "__doc")(F.col("doc_id").cast("long")), F.lit(False))
    cut = (counted.where(touched).join(dropped, F.col("doc_id") == F.col("__doc"), "left")
           .withColumn("__cut", _cutter(shortest)("text", "__dropped"))
           .withColumn("text", F.col("__cut.text")).withColumn("n_dropped", F.col("__cut.n_dropped"))
           .drop("__doc", "__dropped", "__cut"))
    return counted.where(~touched).withColumn("n_dropped", F.lit(0).cast("long")).unionByName(cut)
