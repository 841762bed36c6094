"""The corpus operators with production parameters, each over a whole table of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from jewelbox.llm.alignment import align
from jewelbox.llm.collocations import collocations
from jewelbox.llm.decontamination import contamination
from jewelbox.llm.labelled import fold
from jewelbox.llm.languages import identify_languages
from jewelbox.llm.line_dedup import drop_repeated_lines
from jewelbox.llm.mixing import mix
from jewelbox.llm.near_duplicates import near_duplicates
from jewelbox.llm.nearest import nearest_neighbours
from jewelbox.llm.quality import quality_scores
from jewelbox.llm.secrets import find_secrets
from jewelbox.llm.toxicity import toxicity_scores
from jewelbox.llm.url_rules import COMMON_PATTERNS, judge_urls
from jewelbox.llm.warc import read_records, write_archives
from jewelbox.session import work_dir

# Sites that are let in or kept out as a whole; the longest rule that fits decides.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What removing lines that repeat across documents leaves of each text."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of the sources, weighted 5, 2 and 1 in turn, takes of each document."""
    return mix(_table(spark, folder, "documents"), F.array("source")).select(
        "doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for credentials in all documents, and which of them are secrets."""
    return find_secrets(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of the labels."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four of five folds of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the checkpoint folder and read back."""
    target = f"{work_dir(spark)}/warc-{uuid.uuid4().hex[:12]}"
    return read_records(write_archives(_table(spark, folder, "pages"), target), target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    marked = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10)
    return marked.select("doc_id", "n_words", "n_hit", F.array_size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing 85% of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is let in: by site rules, else by common patterns of poor pages."""
    rules = spark.createDataFrame([(r, v, 1) for r, v in SITE_RULES] + [(r, v, 0) for r, v in COMMON_PATTERNS],
                                  "rule string, verdict string, level int")
    judged = judge_urls(_table(spark, folder, "pages"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("level") == 1, F.col("rule")).alias("rule"), "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of the known ones."""
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(_table(spark, folder, "documents"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"), least=30, longest=4, covered=80, top=2000)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How tokens of a byte-level and a piece tokenizer correspond in every document.

    Their files lie in the folder ``tokenizers``, by default the one that TOKENIZER_DIR names.
    """
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(_table(spark, folder, "documents"), os.path.join(place, "byte_bpe_50k.json"), os.path.join(place, "piece_bpe_32k.model"))
