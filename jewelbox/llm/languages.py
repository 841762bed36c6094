"""Language identification with a Bloom filter per language, sliced by bit.

Each language has a set of n-grams that are typical of it. The filters of all
languages share their positions: one table row holds a bit per language, so two
reads return the mask of all languages that have an n-gram. A text counts how
many of its n-grams each language has, less those expected by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.session import materialize

PER_LANGUAGE = 2000  # texts that a language is learnt from, at most
GRAMS = 30_000  # n-grams in a language's filter, at most
TYPICAL = 0.5  # its rate in a language, as a share of the highest rate in any
WIDTHS = (2, 3, 4, 5)  # bytes of an n-gram, with spaces around words
ROWS_PER_GRAM = 8
PIECE = 1 << 20  # characters of a long text read at a time
OTHER = re.compile(r"[\W\d_]+")


class Filters(NamedTuple):
    names: list[str]  # a bit each, the most frequent language first
    table: np.ndarray  # rows of bytes, a bit per language

    def by_chance(self) -> np.ndarray:
        """Per language how often an n-gram outside its filter seems to be in it."""
        return (np.unpackbits(self.table, axis=1, bitorder="little").mean(axis=0) ** 2)[:len(self.names)]


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text's letters, piece by piece; none for a text without letters."""
    for at in range(0, len(text), PIECE):
        letters = OTHER.sub(" ", text[at:at + PIECE].lower()).strip()
        if not letters:
            continue
        b = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
        h = b.copy()
        for width in range(2, max(WIDTHS) + 1):
            if len(b) < width:
                break
            h = (h[:-1] * np.uint64(0x100000001B3)) ^ (b[width - 1:] + np.uint64(width << 8))
            if width in WIDTHS:
                mixed = h * np.uint64(0x9E3779B97F4A7C15)
                yield mixed ^ mixed >> np.uint64(32)


def _rows(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes & np.uint64(size - 1)).astype(np.int64), (hashes >> np.uint64(36) & np.uint64(size - 1)).astype(np.int64)


def _texts_with_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language and n-gram the number of texts that hold it."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            own = [np.unique(np.concatenate(found)) for text in texts if (found := [*grams(text)])]
            if own:
                gram, count = np.unique(np.concatenate(own), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "texts": count})


def learn_filters(documents: DataFrame, held_out: Column) -> Filters:
    """Filters of all languages in ``lang``, from at most PER_LANGUAGE texts of each.

    Texts are drawn by their hash, so that a rerun learns the same. An n-gram
    is typical of each language where it is half as frequent as where it is
    most so. What reaches the driver is bounded by GRAMS rows per language.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out).select("lang", "text")
    # a share of each language that holds about four times as many texts is picked before the lowest hashes are
    share = usable.groupBy("lang").agg(F.least(F.lit(1.0), 4 * PER_LANGUAGE / F.count(F.lit(1))).alias("share"))
    hashed = usable.withColumn("hash", F.xxhash64("text")).join(share, "lang").where(F.col("hash") / 2.0 ** 64 + 0.5 <= F.col("share"))
    drawn = Window.partitionBy("lang").orderBy("hash", "text")
    sample = materialize(hashed.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= PER_LANGUAGE)
                         .select("lang", "text"), "language-sample")
    sizes = sample.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    held = (sample.mapInPandas(_texts_with_grams, "lang string, gram long, texts long")
            .groupBy("lang", "gram").agg(F.sum("texts").alias("texts")).join(sizes, "lang"))
    rate = F.col("texts") / F.col("size")
    common = Window.partitionBy("lang").orderBy(F.desc("texts"), "gram")
    typical = (held.withColumn("highest", F.max(rate).over(Window.partitionBy("gram"))).where(rate >= TYPICAL * F.col("highest"))
               .withColumn("n", F.row_number().over(common)).where(F.col("n") <= GRAMS)
               .select("lang", "gram").toPandas())
    names = [r["lang"] for r in sizes.orderBy(F.desc("size"), "lang").collect()]
    size = 1 << max(16, (len(typical) * ROWS_PER_GRAM).bit_length())
    table = np.zeros((size, -(-len(names) // 8)), np.uint8)
    for bit, name in enumerate(names):
        for rows in _rows(typical["gram"][typical["lang"] == name].to_numpy(np.int64).view(np.uint64), size):
            table[rows, bit // 8] |= np.uint8(1 << bit % 8)
    return Filters(names, table)


def _judge(text: str | None, filters: Filters, chance: np.ndarray) -> tuple[str, float]:
    total, hits = 0, np.zeros(len(filters.names))
    for hashes in grams(text or ""):
        first, second = _rows(hashes, len(filters.table))
        masks = filters.table[first] & filters.table[second]
        hits += np.unpackbits(masks, axis=1, bitorder="little", count=len(filters.names)).sum(axis=0)
        total += len(hashes)
    if not total or not filters.names:
        return "und", 0.0
    real = np.clip((hits - total * chance) / (1 - chance), 0, None)
    best = int(real.argmax())
    return filters.names[best], float(real[best] / real.sum()) if real[best] else 0.0


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every whole text, learning from the column ``lang`` of the others.

    Adds lang_pred and score (0 to 1, the share of the language in what the
    text's n-grams have in common with any), which replace columns of those
    names. A text that is null or has no letter is ``und`` with score 0, as is
    every text where nothing can be learnt. A text whose n-grams no language
    has gets the most frequent language, with score 0. Rows for which
    ``held_out`` is true or null are not learnt from.
    """
    docs = in_small_batches(documents)
    filters = learn_filters(docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
                                        held_out.alias("held_out")), F.col("held_out"))
    shared = docs.sparkSession.sparkContext.broadcast((filters, filters.by_chance()))

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_judge(text, *shared.value) for text in texts], columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("__judged", judged(F.col("text").cast("string")))
            .select("*", "__judged.*").drop("__judged"))
