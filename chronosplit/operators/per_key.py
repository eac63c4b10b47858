"""Small tables with one row per key (scaler statistics, mask quotas, fallback means).

Each is saved under a fresh path before it is joined, so it is computed once from the
rows that are current then, and Spark knows its real size: it broadcasts the table while
it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronosplit.session import cut_lineage


def saved_per_key(df: DataFrame) -> DataFrame:
    return cut_lineage(df, "per_key")
