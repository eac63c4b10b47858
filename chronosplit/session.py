"""Session helpers: recommended settings and the shared output locations.

Jobs never invent machine-local folders.  Durable outputs go under the lake
root, which is the session setting ``chronosplit.lake.dir`` when present and
otherwise a ``chronosplit-lake`` folder inside the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "chronosplit.lake.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "chronosplit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster; an error when unset."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return path


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake tables the jobs write.

    Stable across applications (streaming jobs resume from progress kept
    there): the ``chronosplit.lake.dir`` setting, else ``chronosplit-lake``
    under the configured ``spark.checkpoint.dir`` (not the per-application
    subfolder Spark creates inside it).
    """
    root = spark.conf.get(LAKE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/chronosplit-lake"


def lake_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([lake_root(spark), *parts])


def run_scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder under the lake for one run's intermediate tables."""
    return lake_path(spark, "_runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in this run's folder under the lake and read it back.

    Used where a result feeds several later stages (the split matrix, the
    masked matrix, neighbour lists reused by every grid setting): a lost
    executor then recomputes from the saved table rather than from the raw
    scans, and the planner sees the table's real size, so a small
    intermediate is broadcast instead of shuffled on every join.
    """
    spark = df.sparkSession
    path = run_scratch(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
