"""Raw JSON documents: athlete exports and timekeeper issue logs.

The document tables hold one top-level array element per row
(``file_name``, ``element_no``, ``body``).  Bodies are parsed once into
Spark's ``VARIANT`` type, which keeps open-shaped JSON (ids that are numbers
or text, events that are names or objects) without a fixed schema and lets
typed fields be pulled out on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronosplit.functions.text import race_key

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_type(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' of a variant value."""
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .when(t.isNotNull(), F.lit("number")))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def text_member(v: Column, path: str) -> Column:
    """A member as text: strings as they are, numbers as their decimal text."""
    return F.try_variant_get(v, path, "string")


def string_member(v: Column, path: str) -> Column:
    """A member only when it is a JSON string, else null."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def integer_member(v: Column, path: str) -> Column:
    """A member only when it is a JSON integer that fits a bigint, else null."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m).isin(*INTEGER_TYPES), F.try_variant_get(m, "$", "bigint"))


def json_text_or_string(v: Column, path: str) -> Column:
    """A string member as is, any other value as its JSON text, null when absent or null."""
    m = member(v, path)
    t = F.schema_of_variant(m)
    return (F.when(t == "STRING", F.try_variant_get(m, "$", "string"))
            .when(t.isNotNull() & (t != "VOID"), F.to_json(m)))


def athlete_records(athlete_docs: DataFrame) -> DataFrame:
    """Athlete documents whose body is a JSON object, with the parsed body ``doc``."""
    parsed = athlete_docs.select("file_name", "element_no", "body",
                                 F.try_parse_json("body").alias("doc"))
    return parsed.where(is_object(F.col("doc"))).withColumn("race_key", race_key("file_name"))


def scan_athletes(athlete_docs: DataFrame) -> DataFrame:
    """One row per athlete object: race key, position, id as text, name and event count."""
    recs = athlete_records(athlete_docs)
    doc = F.col("doc")
    return recs.select(
        "race_key", "file_name", "element_no",
        text_member(doc, "$.id").alias("athlete_id"),
        text_member(doc, "$.name").alias("name"),
        F.coalesce(F.size(F.try_variant_get(doc, "$.events", "array<variant>")), F.lit(0))
        .cast("int").alias("event_count"))


def issue_items(issue_docs: DataFrame) -> DataFrame:
    """Issue objects: members of list elements (position ``item_no``) and bare objects (item 0).

    Anything else (null, numbers, strings, empty lists, non-object members)
    yields nothing.  ``item`` is the issue as a variant.
    """
    parsed = issue_docs.select("file_name", "element_no", F.try_parse_json("body").alias("v"))
    as_list = F.try_variant_get(F.col("v"), "$", "array<variant>")
    items = F.when(as_list.isNotNull(), as_list).when(is_object(F.col("v")), F.array(F.col("v")))
    return (parsed.select("file_name", "element_no",
                          F.posexplode(items).alias("item_no", "item"))
            .where(is_object(F.col("item")))
            .withColumn("race_key", race_key("file_name")))


def issue_columns(items: DataFrame, keep_item: bool = False) -> DataFrame:
    """Header fields of each issue object; with ``keep_item`` the parsed issue stays as ``item``."""
    it = F.col("item")
    extra = [it] if keep_item else []
    return items.select(*extra,
        "race_key", "file_name", "element_no", F.col("item_no").cast("int"),
        text_member(it, "$.id").alias("issue_id"),
        text_member(it, "$.type").alias("type"),
        F.try_to_timestamp(string_member(it, "$.time")).alias("issue_time"),
        text_member(it, "$.athlete_id").alias("athlete_id"),
        text_member(it, "$.collection").alias("collection"),
        json_text_or_string(it, "$.event").alias("event"),
        F.to_json(it).alias("body"))


ISSUE_COLUMNS = ["race_key", "file_name", "element_no", "item_no", "issue_id", "type",
                 "issue_time", "athlete_id", "collection", "event", "body"]


def scan_issues(issue_docs: DataFrame) -> DataFrame:
    """One row per issue object with its header fields and its JSON body."""
    return issue_columns(issue_items(issue_docs))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when an input that must not be empty has no row."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{what}: no input rows")
    return df
