"""From raw documents to training shards.

Each stage takes (spark, docs, tables_dir) with ``docs`` the result of the stage before,
and returns a table with the columns of ``documents``; the last one adds ``shard``.
``run`` applies them in order and saves every result as Parquet, so that a stage starts
from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronosplit.llm.decontaminate import decontaminate
from chronosplit.llm.mixing import mix_sources, repetition_rates
from chronosplit.llm.near_duplicates import keep_one_of_each
from chronosplit.llm.shards import shard_by_bytes
from chronosplit.llm.tables import read
from chronosplit.llm.toxicity import fit_toxicity, score_toxicity
from chronosplit.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, read(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles are at least 80 % alike."""
    return keep_one_of_each(docs, words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside benchmark passages."""
    return decontaminate(docs, read(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in a global random order."""
    return mix_sources(docs, repetition_rates(docs))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents laid out in eight shards of near-equal bytes, each with its ``shard``."""
    return shard_by_bytes(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name)
    return docs
