"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

MOST_BYTES = 8_000_000  # text of each class, unless told otherwise
LEAST_TEXTS = 200  # that a class gives, however long they are
PASSAGES = 16  # that stand for a text too long to be taken whole


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def passages(text: Column, most: int) -> Column:
    """A text whole, or where it has more than ``most`` characters PASSAGES pieces from all over it."""
    place = lambda n: F.floor(n * (F.length(text) / PASSAGES)).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda n: F.substring(text, place(n), F.lit(most // PASSAGES)))
    return F.when(F.length(text) > most, F.array_join(pieces, "\n")).otherwise(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int,
                    most_bytes: int = MOST_BYTES) -> pd.DataFrame:
    """Texts with label 0 or 1 (column y), held-out rows aside.

    Each class gives at most ``per_class`` texts, in the order of their ids'
    hashes, and ends with the one that takes it over ``most_bytes``. A text of
    over a LEAST_TEXTS-th of that is represented by passages from all over it.
    A rerun gives the same rows. Labels without a text give none.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out)
    drawn = [usable.where(F.col(label) == y).select("doc_id", F.col(label).cast("int").alias("y"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    texts = (documents.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")  # at most 2 x per_class ids
             .withColumn("text", passages(F.col("text"), most_bytes // LEAST_TEXTS)))
    before = Window.partitionBy("y").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    return (texts.withColumn("before", F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0)))
            .where(F.col("before") < most_bytes).drop("before").toPandas().sort_values(["doc_id", "text"], ignore_index=True))
