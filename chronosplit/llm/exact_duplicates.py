"""Exact duplicates: one document of each group of equal texts stays.

A text may be copied so often that all rows with its digest would meet in one task.  A
Misra-Gries summary therefore names the digests that may hold more than a thousandth of
the rows.  Those few are counted exactly, which needs no more than a partial sum per task,
and their winners are broadcast: every task then settles its own rows.  The groups of all
other digests are small and are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.session import cut_lineage

COUNTERS = 1000

EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents),
     g AS (SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY ALL)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM d JOIN g USING (text_sha256)
"""


def _settled(rows: DataFrame, counters: int) -> DataFrame:
    """``rows`` (digest, doc_id, line, ...) with ``best``, the row that stays, and ``group_size``.

    ``rows`` is a saved table.  At most ``counters`` digests are broadcast.
    """
    place = F.struct("doc_id", "line")
    brief = F.xxhash64("digest")
    frequent = (rows.select(brief.alias("brief")).stat.freqItems(["brief"], 1 / counters)
                .select(F.explode("brief_freqItems").alias("brief")))
    winners = cut_lineage(rows.withColumn("brief", brief).join(F.broadcast(frequent), "brief", "left_semi")
                          .groupBy("digest").agg(F.max(place).alias("best"), F.count(F.lit(1)).alias("group_size")),
                          "frequent_texts")
    group = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    return rows.join(F.broadcast(winners), "digest").unionByName(
        rest.withColumns({"best": F.max(place).over(group), "group_size": F.count(F.lit(1)).over(group)}))


def _digested(docs: DataFrame, *more) -> DataFrame:
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cut_lineage(docs.select(digest.alias("digest"), "doc_id",
                                   F.monotonically_increasing_id().alias("line"), *more), "digests")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The group of every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as empty.  The row with the largest
    ``doc_id`` stays, a null id only where there is no other; of rows equal in text and id
    one stays.  An empty table gives an empty result.
    """
    return _settled(_digested(docs), counters).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("line") == F.col("best.line")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs`` that stay, by the rule of ``exact_duplicates``, with all their columns."""
    rows = _digested(docs, F.struct("*").alias("row"))
    return _settled(rows, counters).where("line = best.line").select("row.*")
