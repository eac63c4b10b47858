"""Writers for lake tables and exports.

Writes go through Spark's commit protocol, so a task lost with its executor is
retried without leaving partial files.  ``publish`` writes a table and returns a
DataFrame read back from it with the same schema; downstream work then starts
from the written copy instead of re-running the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    back = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    return back.select(*df.columns)


def csv_columns(df: DataFrame) -> list:
    """Column expressions of ``df`` as CSV holds them: arrays, maps and structs as JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return cols


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Columns CSV cannot hold (arrays, maps, structs) become their JSON text."""
    return df.select(*csv_columns(df))


def csv_read_schema(schema: T.StructType) -> T.StructType:
    """Schema used to read back a CSV copy: nested columns as text."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(
            f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType, True)
        for f in schema.fields])


# Text is kept exactly: no trimming, line breaks inside quotes, quotes doubled, and
# instants with microseconds and offset.  Nulls are bare and empty texts quoted.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "lineSep": "\n",
}
# What the reader puts in place of a bare field before it becomes null; a
# noncharacter, so that no field of text equals it.
BARE_FIELD = "\uffff"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              compression: str | None = None) -> None:
    """Headed CSV that ``read_csv`` reads back to the same rows."""
    writer = flatten_for_csv(df).write.mode("overwrite").options(**CSV_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("nullValue", BARE_FIELD).csv(path))
