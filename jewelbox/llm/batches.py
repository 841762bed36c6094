"""Sizes of the batches in which texts reach Python workers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

RECORDS = 500  # Spark counts rows, not bytes; its usual 10,000 whole texts take much memory
BYTES = 1 << 24  # of a batch; a longer text is a batch of its own


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, with the session set to hand over few rows, and few bytes, at a time."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", RECORDS)
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES)
    return documents


def text_groups(texts, most: int) -> Iterator[list]:
    """Consecutive texts of about ``most`` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > most:
            yield group
            group, size = [], 0
    if group:
        yield group
