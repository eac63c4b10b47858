"""Mixing sources to target weights by Poisson replication, with DataFrame functions only.

Each document of a source is repeated as often as a Poisson variable with the source's
repetition rate says.  The variable is drawn by inverting the distribution at a number
hashed from the seed and the row, so the same rows and seed give the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronosplit.session import cut_lineage


def repetition_rates(docs: DataFrame, by: str = "source", weights: dict[str, float] | None = None,
                     smoothing: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """(source, rate): mean copies of a document so that sources reach their weights.

    ``weights`` are shares of the output's characters by source, of which sources not
    named get none.  Without weights a source's share is its share of the input raised
    to ``smoothing``, which lifts small sources.  The output has ``epochs`` times the
    characters of the input.  Documents without a source are a source of their own.
    """
    sizes = docs.groupBy(F.col(by).alias("source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sized = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "_source string, weight double")
        sized = sizes.join(given, F.col("source").cast("string") == F.col("_source"), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = sized.agg(F.sum("size").alias("_all"), F.sum("weight").alias("_weights"))
    return sized.join(F.broadcast(totals)).select(
        "source", (F.lit(epochs) * F.col("_all") * F.col("weight") / F.col("_weights") / F.col("size"))
        .alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... at ``rate``, as far as doubles tell them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda a, n: F.struct(
        (a["log"] + F.ln(rate) - F.ln(n)).alias("log"),
        F.concat(a["steps"], F.array(F.element_at(a["steps"], -1) + F.exp(a["log"] + F.ln(rate) - F.ln(n))))
        .alias("steps")))["steps"]


def mix_sources(docs: DataFrame, rates: DataFrame, by: str = "source", seed: int = 17,
                copy: str | None = None) -> DataFrame:
    """``docs`` repeated at the rate of their source, in a global random order.

    A document's copies are the smallest number whose cumulative probability exceeds
    its hashed draw.  Rows equal in ``doc_id`` and text draw alike.  Sources that
    ``rates`` does not name, or names with a rate of 0, get no copies.  ``copy`` names a
    column to number the copies from 1; other columns are unchanged.
    """
    drawn = cut_lineage(rates.where("rate > 0").select("source", poisson_steps(F.col("rate")).alias("steps")), "rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**53)) / float(2**53)
    # The whole row travels as one value, so that its columns may have any name.
    rows = docs.drop(copy) if copy else docs
    rows = rows.select(F.struct("*").alias("row"), F.col(by).alias("by"), "doc_id", draw.alias("draw"))
    copies = F.size(F.filter("steps", lambda p: p <= F.col("draw")))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "number", F.monotonically_increasing_id())
    return (rows.join(drawn, rows["by"].eqNullSafe(drawn["source"]))
            .withColumn("copies", copies).where("copies > 0")
            .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row", "number", order.alias("order")).repartition("order").sortWithinPartitions("order")
            .select("row.*", *([F.col("number").alias(copy)] if copy else [])))
