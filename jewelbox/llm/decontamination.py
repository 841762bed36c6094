"""Benchmark passages in documents, found with Wu-Manber multi-pattern search.

Benchmark texts are cut into windows of consecutive words. A table over
hashed 8-byte blocks tells how far the search may jump from any position
without missing a window; where the jump is zero, the hash of the window's
leading bytes selects the windows that may stand there, and comparing bytes
confirms them. The search runs over many stretches of text side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.llm.key_filter import key_filter
from jewelbox.session import materialize

BLOCK = 8
LANE = 2048  # bytes of text each side-by-side search covers
SEARCH_BYTES = 1 << 20
PART_BYTES = 1 << 24  # benchmark text whose tables are held at a time

# digits, lower-cased letters and all bytes of non-ASCII characters make up words
_WORD_BYTES = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
                    for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def windows(text: str | None, width: int) -> set[bytes]:
    """The distinct windows of a text, each with a space at both ends."""
    own = plain_words(text)
    return {b" " + b" ".join(own[i:i + width]) + b" " for i in range(max(1, len(own) - width + 1))} if own else set()


def _blocks(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number."""
    return np.ndarray((len(text) - BLOCK + 1,), "<u8", text, strides=(1,))


def _hash(values: np.ndarray, bits: int) -> np.ndarray:
    return ((values ^ values >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


class PatternSearch:
    """All occurrences of patterns of at least ``BLOCK`` bytes."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.reach = min(map(len, patterns))
        self.bits = max(16, (len(patterns) * 8).bit_length())
        heads = np.frombuffer(b"".join(p[:self.reach] for p in patterns), np.uint8).reshape(-1, self.reach)
        farthest = self.reach - BLOCK + 1
        self.shift = np.full(1 << self.bits, farthest, np.int64)
        for end in range(BLOCK, self.reach + 1):
            block = np.ascontiguousarray(heads[:, end - BLOCK:end]).view("<u8").ravel()
            np.minimum.at(self.shift, _hash(block, self.bits), self.reach - end)
        self.buckets: dict[bytes, list[int]] = {}
        for n, p in enumerate(patterns):
            self.buckets.setdefault(p[:self.reach], []).append(n)

    def find(self, text: bytes) -> list[tuple[int, int]]:
        """(start, pattern number) of every occurrence."""
        if len(text) < self.reach:
            return []
        blocks = _blocks(np.frombuffer(text, np.uint8))
        at = np.arange(self.reach - BLOCK, len(blocks), LANE)  # last block of a head that may end here
        stop = np.minimum(at + LANE, len(blocks))
        hits = []
        while len(at):
            jump = self.shift[_hash(blocks[at], self.bits)]
            hits.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        starts = np.concatenate(hits) - (self.reach - BLOCK)
        return [(s, n) for s in starts[np.frombuffer(text, np.uint8)[starts] == 32].tolist()
                for n in self.buckets.get(text[s:s + self.reach], ())
                if text.startswith(self.patterns[n], s)]


class WindowSearch:
    """Windows of benchmark items in batches of documents."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            for w in windows(text, width):
                owners.setdefault(w, set()).add(item)
        self.owners = owners
        # a short pattern shortens every jump, so the few short windows have a search of their own,
        # and those shorter than a block are looked up as whole words
        sizes = [(BLOCK, 3 * BLOCK), (3 * BLOCK, 1 << 60)]
        self.searches = [PatternSearch(p) for a, b in sizes if (p := [w for w in owners if a <= len(w) < b])]
        self.tiny = {w for w in owners if len(w) < BLOCK}

    def scan(self, texts) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: number of words, spans of words inside windows, items found."""
        group: list[bytes] = []
        counts: list[int] = []
        size = 0
        for text in texts:
            own = plain_words(text)
            group.append(b" " + b" ".join(own) + b" \n")
            counts.append(len(own))
            size += len(group[-1])
            if size > SEARCH_BYTES:
                yield from self._scan(group, counts)
                group, counts, size = [], [], 0
        yield from self._scan(group, counts)

    def _scan(self, group: list[bytes], counts: list[int]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        text = b"".join(group)
        found = [(at, search.patterns[n]) for search in self.searches for at, n in search.find(text)]
        for w in self.tiny:
            at = text.find(w)
            while at >= 0:
                found.append((at, w))
                at = text.find(w, at + 1)
        ends = np.cumsum([len(t) for t in group])
        hits: dict[int, list[tuple[int, bytes]]] = {}
        for f, doc in zip(found, np.searchsorted(ends, [f[0] for f in found], side="right").tolist()):
            hits.setdefault(doc, []).append(f)
        for doc, count in enumerate(counts):
            spans, word, seen = [], 0, int(ends[doc]) - len(group[doc])
            for at, w in sorted(hits.get(doc, ())):
                word, seen = word + text.count(b" ", seen, at), at
                spans.append((word, word + w.count(b" ") - 1))
            yield count, spans, {i for _, w in hits.get(doc, ()) for i in self.owners[w]}


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _findings(batches: Iterator[pd.DataFrame], items, width: int) -> Iterator[pd.DataFrame]:
    """What some of the items' windows hit, for the texts that hold any."""
    tables = WindowSearch(items.value, width)
    for batch in batches:
        rows = []
        for digest, (_, spans, names) in zip(batch["digest"], tables.scan(batch["text"])):
            if spans:
                spans = joined_spans(spans)
                rows.append((digest, [a for a, _ in spans], [b for _, b in spans], sorted(names)))
        yield pd.DataFrame(rows, columns=["digest", "starts", "ends", "items"])


def _searcher(items, width: int):
    """A column function that searches texts and adds what was found in them earlier."""
    @F.pandas_udf("n_words long, n_hit long, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tables = WindowSearch(items.value, width)
        for texts, earlier in batches:
            rows = []
            for (count, spans, names), known in zip(tables.scan(texts), earlier):
                for old in known if known is not None else ():
                    spans = [*spans, *zip(old["starts"], old["ends"])]
                    names = names.union(old["items"])
                rows.append((count, sum(b - a for a, b in joined_spans(spans)), sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items"])
    return search


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Mark documents that hold passages of benchmark texts.

    A passage is a window of ``width`` consecutive words of an item (a whole
    item, if it has fewer), compared with A-Z lower-cased and every ASCII
    character but letters and digits taken as a break. Returns every row of
    ``documents`` with n_words, n_hit (words inside passages) and items (the
    item_ids found, sorted as strings), which replace columns of those names.
    Null or wordless texts hold nothing; null or wordless items, and items
    without item_id, are found nowhere.

    The benchmark is searched in parts of about 16 MB, so that its tables fit
    any executor; with more than one part, texts are read once for each, and
    only what was found is kept between them.
    """
    items = (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
             .where(F.col("item_id").isNotNull() & F.col("text").isNotNull()))
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def part(n: int):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == n).collect()
        return documents.sparkSession.sparkContext.broadcast([tuple(r) for r in own])

    docs = in_small_batches(documents).drop("n_words", "n_hit", "items")
    text = F.col("text").cast("string")
    spans = "starts array<int>, ends array<int>, items array<string>"
    earlier = [materialize(docs.where(text.isNotNull()).select(F.sha2(text, 256).alias("digest"), text.alias("text"))
                           .mapInPandas(lambda b, own=part(n): _findings(b, own, width), f"digest string, {spans}"), "passages")
               for n in range(parts - 1)]
    if earlier:
        # equal texts have equal findings, so a text has at most one for each part
        found = materialize(reduce(DataFrame.unionByName, earlier).groupBy(F.col("digest").alias("__digest"))
                            .agg(F.collect_set(F.struct("starts", "ends", "items")).alias("__found")), "passages")
        hit = F.coalesce(key_filter(found, "__digest")(F.sha2(text, 256)), F.lit(False))
        docs = (docs.where(hit).join(found, F.sha2(text, 256) == F.col("__digest"), "left").drop("__digest")
                .unionByName(docs.where(~hit), allowMissingColumns=True))
    else:
        docs = docs.withColumn("__found", F.lit(None).cast("array<struct<starts:array<int>,ends:array<int>,items:array<string>>>"))
    return (docs.withColumn("__own", _searcher(part(parts - 1), width)(text, "__found"))
            .withColumn("n_words", F.col("__own.n_words")).withColumn("n_hit", F.col("__own.n_hit"))
            .withColumn("items", F.col("__own.items")).drop("__own", "__found"))
