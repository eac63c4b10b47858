"""Table helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 4_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_any_columns(*used: str) -> Callable:
    """Decorate an operator on ``docs`` so that columns other than ``used`` may have any name.

    The operator sees them numbered (``_0``, ``_1``, ...) and cannot mistake them for its
    own; those named like one of its results are replaced.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            names = {c if c in used else f"_{k}": c for k, c in enumerate(docs.columns)}
            out = operator(docs.toDF(*names), *args, **options)
            results = {c for c in out.columns if c not in names} | set(used)
            kept = [c for c in out.columns if c in results or names[c] not in results]
            return out.select(*kept).toDF(*[names.get(c, c) for c in kept])

        return run

    return decorate


def broadcast_within(saved: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``saved`` marked for broadcast when it holds at most ``rows`` rows, else unmarked.

    ``saved`` must be a saved table of a few fixed-width columns, so that the count
    reads no data and bounds the bytes.  Beyond it Spark picks a shuffled join.
    """
    return F.broadcast(saved) if saved.count() <= rows else saved
