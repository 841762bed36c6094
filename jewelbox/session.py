"""Session settings the warehouse jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"  # takes about a third less than Parquet's default for lines of sales

# Settings every job assumes: UTC clock, ANSI casts, adaptive execution with
# skew splitting and runtime broadcast of sides that turn out to be small.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "jewelbox", extra: dict | None = None) -> SparkSession:
    """A single-machine session for development, tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir``,
    or one set on the context); jobs that keep state or cut lineage need it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage error is raised, not taken for a no."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts lineage (a lost executor recomputes from the stored files, not
    from the start of the job), computes ``df`` exactly once, and keeps the
    result columnar for the steps that read it.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
