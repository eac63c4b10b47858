"""Jobs that load, validate and export whole race tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronosplit.functions.timefns import iso_date
from chronosplit.session import lake_path
from chronosplit.sources.sinks import csv_columns, csv_read_schema, read_csv, write_csv
from chronosplit.sources.tables import KEY_COLUMNS, RACE_TABLES, SCHEMAS, read_table


def rejection_reasons(df: DataFrame, name: str) -> F.Column:
    """Comma-separated reasons a row of table ``name`` is rejected; null when it is kept."""
    reasons = [F.when(F.col(k).isNull(), F.lit(f"null_{k}")) for k in KEY_COLUMNS[name]]
    if name == "athletes":
        reasons.append(F.when(F.col("birthdate").isNotNull() & iso_date(F.col("birthdate")).isNull(),
                              F.lit("invalid_birthdate")))
    joined = F.concat_ws(",", *reasons)
    return F.when(joined != "", joined)


def run_race_tables_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the six race tables with declared schemas, writes kept rows as lake tables
    (athletes with a parsed ``birth_date``) and rejected rows, with table name and reason,
    to one quarantine table; returns the row counts of every table, empty ones included.
    """
    rejected, tallies = [], []
    for name in RACE_TABLES:
        df = read_table(spark, tables_dir, name)
        flagged = df.withColumn("_reason", rejection_reasons(df, name))
        kept = flagged.where(F.col("_reason").isNull()).drop("_reason")
        if name == "athletes":
            kept = kept.withColumn("birth_date", iso_date(F.col("birthdate")))
        kept.write.mode("overwrite").parquet(lake_path(spark, "ingest", "tables", name))
        rejected.append(flagged.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row")))
        tallies.append(flagged.agg(F.count(F.lit(1)).alias("rows_read"),
                                   F.count_if(F.col("_reason").isNull()).alias("rows_kept"),
                                   F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined"))
                       .select(F.lit(name).alias("table_name"), "*"))
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(
        lake_path(spark, "ingest", "quarantine"))
    return reduce(DataFrame.unionByName, tallies)


def _row_hash(cols) -> F.Column:
    """Hash of a row, as a decimal so that sums over very many rows cannot overflow."""
    return F.pmod(F.xxhash64(*cols), F.lit(2_147_483_647)).cast("decimal(28,0)")


def row_checksum(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint of a multiset of rows: count and a bounded hash sum."""
    h = _row_hash([F.col(f"`{c}`") for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h"))


def run_export_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every race table as Parquet and as gzip CSV with a header (list columns as
    JSON text) and checks that both copies read back to the same rows."""
    out = []
    for name in RACE_TABLES:
        df = read_table(spark, tables_dir, name)
        pq_path = lake_path(spark, "export", "parquet", name)
        csv_path = lake_path(spark, "export", "csv_gzip", name)
        df.write.mode("overwrite").parquet(pq_path)
        write_csv(df, csv_path, compression="gzip")
        pq = spark.read.schema(SCHEMAS[name]).parquet(pq_path)
        csv = read_csv(spark, csv_path, csv_read_schema(SCHEMAS[name]))
        # Both fingerprints of the source (as stored, and as CSV text) in one pass.
        src = df.select(_row_hash([F.col(f"`{c}`") for c in df.columns]).alias("_h_pq"),
                        _row_hash(csv_columns(df)).alias("_h_csv"))
        want = src.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_h_pq"), F.lit(0)).alias("h_pq"),
                       F.coalesce(F.sum("_h_csv"), F.lit(0)).alias("h_csv")).first()
        got_pq, got_csv = row_checksum(pq).first(), row_checksum(csv).first()
        if (want["n"], want["h_pq"]) != (got_pq["n"], got_pq["h"]):
            raise RuntimeError(f"{name}: Parquet copy differs from the source")
        if (want["n"], want["h_csv"]) != (got_csv["n"], got_csv["h"]):
            raise RuntimeError(f"{name}: CSV copy differs from the source")
        out += [(name, "parquet", got_pq["n"]), (name, "csv_gzip", got_csv["n"])]
    return spark.createDataFrame(out, "table_name string, format string, rows_written bigint")
