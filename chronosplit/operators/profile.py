"""Structure profiles of raw JSON documents.

``structure_paths`` walks every document to all depths and emits each value
occurrence with its path and JSON type.  Object members extend the path with
``.key`` and list members with ``.[]`` (no leading dot at the root, whose path
is empty).  The walk is a short function with its own stack, applied to Arrow batches
with ``mapInPandas``: the documents stay partitioned across executors and the
merge into profiles is ordinary Spark aggregation, so the result does not
depend on row order or on how files are split.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.functions.text import doc_kind, race_key
from chronosplit.session import cut_lineage

PATH_SCHEMA = "race_key string, kind string, path string, value_type string, value string"

# Values that a task gathers before it hands them to Spark, give or take one document.
ROWS_AT_ONCE = 20_000


def path_walker():
    """Build the batch function that walks documents.

    Returned as a closure so that Spark ships it to Python workers by value,
    without requiring this package to be installed on the executors.
    """
    def walk(doc):
        """(path, type, value) of every value of ``doc``; a stack keeps deep nesting off the call stack."""
        left = [("", doc)]
        while left:
            path, value = left.pop()
            before = f"{path}." if path else ""
            if isinstance(value, dict):
                yield path, "object", None
                left.extend((before + key, child) for key, child in value.items())
            elif isinstance(value, list):
                yield path, "array", None
                left.extend((f"{before}[]", child) for child in value)
            else:
                kind = ("null" if value is None else "boolean" if isinstance(value, bool)
                        else "number" if isinstance(value, (int, float)) else "string")
                yield path, kind, json.dumps(value, ensure_ascii=False)

    at_once, columns = ROWS_AT_ONCE, ["race_key", "kind", "path", "value_type", "value"]

    def walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rk, kind, body in zip(pdf["race_key"], pdf["kind"], pdf["body"]):
                if len(rows) >= at_once:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                try:
                    doc = json.loads(body)
                except (TypeError, ValueError):
                    continue
                rows.extend((rk, kind, *found) for found in walk(doc))
            yield pd.DataFrame(rows, columns=columns)

    return walk_batches


def structure_paths(docs: DataFrame) -> DataFrame:
    """``docs``: (file_name, body) rows of athlete and/or issue documents."""
    src = docs.select(race_key("file_name").alias("race_key"), doc_kind("file_name").alias("kind"),
                      "body")
    return src.mapInPandas(path_walker(), PATH_SCHEMA)


def structure_profile(paths: DataFrame, keys: list[str], max_unique: int = 0) -> DataFrame:
    """Per ``keys`` + path: occurrences, distinct typed scalar values, status and small value lists.

    Value lists are collected only for paths whose distinct count is within
    the cap (or seen once), after the counts are known, so no path with many
    values is ever gathered into one row.  The counts per value are saved, so the
    documents are walked once.
    """
    g = [*keys, "path"]
    scalar = F.col("_scalar")
    counts = cut_lineage(
        paths.withColumn("_scalar", ~F.col("value_type").isin("object", "array"))
        .groupBy(*g, "_scalar", F.when(scalar, F.col("value")).alias("value"))
        .agg(F.count(F.lit(1)).alias("_n")), "path_values")
    per_path = counts.groupBy(*g).agg(
        F.sum("_n").alias("n_obs"),
        F.max(scalar.cast("int")).alias("_has_scalar"),
        F.max((~scalar).cast("int")).alias("_has_container"))
    distinct_vals = counts.where(scalar).select(*g, "value")
    n_distinct = distinct_vals.groupBy(*g).agg(F.count(F.lit(1)).alias("n_distinct"))
    summary = (per_path.join(n_distinct, g, "left")
               .withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)).cast("long")))
    status = (F.when((F.col("_has_scalar") == 1) & (F.col("_has_container") == 1), F.lit("conflict"))
              .when(F.col("_has_scalar") == 0, F.lit("container"))
              .when((F.col("n_obs") == 1) | (F.col("n_distinct") <= max_unique), F.lit("values"))
              .otherwise(F.lit("many")))
    summary = summary.withColumn("status", status)
    small = summary.where(F.col("status") == "values").select(*g)
    values = (distinct_vals.join(small, g, "left_semi").groupBy(*g)
              .agg(F.array_sort(F.collect_list("value")).alias("values")))
    return (summary.join(values, g, "left")
            .select(*g, "n_obs", "n_distinct", "status",
                    F.when(F.col("status") == "values", F.col("values")).alias("values")))
