"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronosplit.session import lake_path
from chronosplit.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: ``<dir>/<name>.parquet`` as one file or a folder."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Folder of one job's checkpoint and outputs, distinct per source folder.

    A URI names its source whatever the working directory; a plain path is made absolute.
    """
    source = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.md5(source.encode()).hexdigest()[:12]
    return lake_path(spark, "streams", job, tag)


def batch_writer(home: str, outputs):
    """``foreachBatch`` function writing each named output of a batch to ``<home>/<name>/batch_id=<id>``.

    ``outputs`` maps a name to a function of the batch DataFrame.  The batch is
    persisted while its outputs are written, and a replayed batch overwrites
    its own folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, make in outputs.items():
                make(batch).write.mode("overwrite").parquet(f"{home}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written so far under ``path`` (empty when none)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))


def process_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
