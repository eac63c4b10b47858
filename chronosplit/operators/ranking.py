"""Ranking inside groups that may be very large.

A window partitioned by a hot key (one race may hold a third of all readings)
sends the whole group to one task.  ``bucketed_rank`` splits every group into
buckets of a coarse, order-preserving key, ranks within each (group, bucket)
and adds the number of rows in earlier buckets, which come from a small
aggregated count table.  The result equals the plain window rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                  bucket: Column, name: str = "rank", method: str = "rank") -> DataFrame:
    """Add ``name`` = rank (or row_number) of each row within ``group_cols`` by ``order_cols``.

    ``bucket`` must be non-null and non-decreasing along ``order_cols`` within a
    group, so that every row of an earlier bucket sorts before every row of a
    later one and tied rows share a bucket.
    """
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    fn = F.rank() if method == "rank" else F.row_number()
    return (d.join(offsets, [*group_cols, "_bucket"])
            .withColumn(name, (F.col("_offset") + fn.over(within)).cast("int"))
            .drop("_bucket", "_offset"))


def bucketed_running_sum(df: DataFrame, group_cols: list[str], order_col: str, value: str, bucket: Column,
                         name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows of ``group_cols`` up to and including each row.

    ``order_col`` tells the rows of a group apart, and ``bucket`` does not decrease along it.
    """
    d = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = d.groupBy(*group_cols, "_bucket").agg(F.sum(value).alias("_sum")).select(
        *group_cols, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    return (d.join(earlier, [*group_cols, "_bucket"])
            .withColumn(name, F.col("_offset") + F.sum(value).over(within)).drop("_bucket", "_offset"))
