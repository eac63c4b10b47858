"""Declared schemas of the race tables and a reader that enforces them.

Tables live as one Parquet dataset per table under a base folder
(``<base>/<name>.parquet``).  Reading with a declared schema keeps identifier
columns as text (an id such as ``045`` must never become the number 45) and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "races": _schema(("race_id", S), ("slug", S), ("name", S), ("city", S), ("country", S),
                     ("race_date", T.DateType()), ("time_zone", S)),
    "race_events": _schema(("event_id", S), ("race_id", S), ("event_name", S), ("gun_time", TS),
                           ("distance_m", D)),
    "course_points": _schema(("race_id", S), ("event_id", S), ("split", S), ("position", I),
                             ("distance", D)),
    "athletes": _schema(("athlete_id", S), ("name", S), ("surname", S), ("birthdate", S),
                        ("gender", S), ("nationality", S), ("club", S), ("updated_at", TS)),
    "participations": _schema(("athlete_id", S), ("race_id", S), ("event_id", S), ("bib", S),
                              ("category", S), ("status", S), ("team", S), ("wave", S),
                              ("chip", T.ArrayType(S)), ("updated_at", TS)),
    "checkpoint_times": _schema(("reading_id", L), ("athlete_id", S), ("race_id", S),
                                ("event_id", S), ("split", S), ("distance", D), ("netTime", L),
                                ("time", L), ("originalTime", L), ("offset", L),
                                ("raw_backupOffset", L), ("raw_times_official", L),
                                ("raw_times_real", L), ("rawTime", TS), ("raw_rawTime", TS),
                                ("raw_originalTime", TS), ("raw_times_rawTime", TS),
                                ("ingested_at", TS)),
    "athlete_docs": _schema(("file_name", S), ("element_no", I), ("body", S)),
    "issue_docs": _schema(("file_name", S), ("element_no", I), ("body", S)),
}

RACE_TABLES = ("races", "race_events", "course_points", "athletes", "participations",
               "checkpoint_times")

# Columns that identify a row; a null in any of them makes the row unusable.
KEY_COLUMNS = {
    "races": ("race_id",),
    "race_events": ("event_id",),
    "course_points": ("event_id", "split"),
    "athletes": ("athlete_id",),
    "participations": ("athlete_id", "race_id", "event_id"),
    "checkpoint_times": ("athlete_id", "race_id", "event_id", "split"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables under one base folder: ``tables.checkpoint_times``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
