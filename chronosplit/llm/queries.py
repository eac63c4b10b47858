"""Jobs ``run_<name>(spark, tables_dir)`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from chronosplit.llm.decontaminate import contamination_report
from chronosplit.llm.exact_duplicates import exact_duplicates
from chronosplit.llm.main_text import extract_main_text
from chronosplit.llm.mixing import mix_sources, repetition_rates
from chronosplit.llm.near_duplicates import near_duplicates
from chronosplit.llm.neighbours import build_index, nearest_neighbours
from chronosplit.llm.passages import remove_repeated_passages
from chronosplit.llm.phrases import collocations
from chronosplit.llm.shards import shard_table
from chronosplit.llm.tables import read
from chronosplit.llm.token_files import read_token_files, write_token_files
from chronosplit.llm.toxicity import fit_toxicity, held_out, score_toxicity
from chronosplit.session import run_scratch


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80 % alike."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=4, percent=80)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out third of the ids."""
    docs = read(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from."""
    return contamination_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: documents repeated so that small sources gain weight, shuffled."""
    docs = read(spark, tables_dir, "documents")
    return mix_sources(docs, repetition_rates(docs), copy="copy")


def run_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in eight shards of near-equal bytes."""
    return shard_table(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    index = build_index(read(spark, tables_dir, "embeddings"))
    return nearest_neighbours(index, index.where("vec_id % 50 = 0"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to binary files, read them back and sum them up."""
    folder = run_scratch(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read(spark, tables_dir, "documents"), tokenizer, folder, by_word=True)
    return read_token_files(folder, files)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that occur earlier."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, 20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most above chance."""
    return collocations(read(spark, tables_dir, "documents"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return exact_duplicates(read(spark, tables_dir, "documents"))
