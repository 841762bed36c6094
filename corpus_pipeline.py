"""A corpus pipeline: raw documents to a training mixture in five stages.

``run(spark, folder)`` takes ``folder/documents.parquet`` through STAGES. Each
stage is a function of (spark, docs, folder) that returns a DataFrame; it is
written as Parquet in the shared checkpoint folder and read back as the next
one's docs, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jewelbox.llm.decontamination import contamination
from jewelbox.llm.key_filter import without_keys
from jewelbox.llm.labelled import fold
from jewelbox.llm.line_dedup import drop_repeated_lines
from jewelbox.llm.mixing import mix
from jewelbox.llm.near_duplicates import near_duplicates
from jewelbox.llm.quality import quality_scores
from jewelbox.session import materialize

LOWEST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(docs, labels, held_out=fold(F.col("doc_id"), 5) == 0)
    return scored.where(F.col("score") >= LOWEST_QUALITY).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document holds; those left without text go."""
    cut = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim(F.translate("text", "\t\n\x0b\x0c\r", "     ")) == "")
    kept = cut.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    gone = materialize(near_duplicates(docs, width=5, percent=80).where(~F.col("kept")).select("doc_id"), "near-copies")
    return without_keys(docs, gone, "doc_id").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    marked = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.where(F.col("n_hit") == 0).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mixture, with the words taken of each (``taken``, up to twice its ``size``)."""
    mixed = mix(docs, F.array("source"))
    return mixed.where(F.col("taken") > 0).select(*docs.columns, "size", "taken")


STAGES = [
    ("quality", good_documents),
    ("repeated lines", fresh_lines),
    ("near duplicates", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("source mixture", mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
