"""Approximate nearest neighbours by cosine with a permutation index.

A vector is represented by its nearest pivots in order of nearness.  Blocks of vectors
post these orders in an inverted file by pivot.  A query adds up, over its own pivots'
posting lists, how closely the places agree (the footrule distance between the orders,
counted from its largest value down), and the vectors that agree best are reranked by
their exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.session import cut_lineage

PIVOTS, NEAREST = 256, 48
BLOCK_ROWS, QUERY_ROWS = 16_384, 2048
"""Most vectors and queries (about) that one search task holds."""


def usable(vector: Column) -> Column:
    """Vectors with finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~bad, F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.float64) for x in column])


def build_index(vectors: DataFrame, pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """Saved index of ``vectors`` (``vec_id``, ``embedding``): each row with its ordered pivots.

    The pivots are up to ``pivots`` vectors in the order of a hash of their components.
    Unusable vectors, and vectors of another length than most, are left out.
    """
    good = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    width = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "line long, vec_id long, vector binary, places binary"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    good = good.where(F.size("embedding") == width["n"])
    picked = good.select("embedding", F.xxhash64("embedding").alias("h")).dropDuplicates(["h"]).orderBy("h")
    centres = _unit(np.array([r["embedding"] for r in picked.limit(pivots).collect()], np.float64))

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["embedding"].to_numpy()).astype(np.float64)
                near = np.argsort(-(_unit(rows) @ centres.T), axis=1, kind="stable")[:, :nearest]
                yield pd.DataFrame({"line": batch["line"], "vec_id": batch["vec_id"],
                                    "vector": [r.tobytes() for r in rows],
                                    "places": [r.tobytes() for r in near.astype(np.int16)]})

    return cut_lineage(good.select(F.monotonically_increasing_id().alias("line"), "vec_id", "embedding")
                       .mapInPandas(order, schema), "vectors")


def _search(k: int, candidates: int):
    columns = ["query_line", "query_id", "vec_id", "score"]

    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame(columns=columns)
        block = block.sort_values(["vec_id", "line"])
        ids, lines, n = block["vec_id"].to_numpy(), block["line"].to_numpy(), len(block)
        vectors = _stack(block["vector"])
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        places = np.stack([np.frombuffer(x, np.int16) for x in block["places"]])
        m = places.shape[1]
        by_pivot = np.argsort(places, axis=None, kind="stable")
        row, place = np.divmod(by_pivot, m)
        ends = np.searchsorted(places.ravel()[by_pivot], np.arange(places.max() + 2))
        out = []
        for line, query, vector, pivots in queries[["line", "vec_id", "vector", "places"]].itertuples(index=False):
            agree = np.zeros(n, np.int64)
            for q, pivot in enumerate(np.frombuffer(pivots, np.int16)):
                if pivot + 1 < len(ends):
                    posted = slice(ends[pivot], ends[pivot + 1])
                    agree[row[posted]] += m - np.abs(place[posted] - q)
            agree = agree * n - np.arange(n)
            agree[lines == line] = np.iinfo(np.int64).min
            best = np.argpartition(-agree, candidates)[:candidates] if n > candidates else np.arange(n)
            best = np.sort(best[lines[best] != line])
            v = np.frombuffer(vector, np.float64)
            score = (vectors[best] * v).sum(axis=1) / (lengths[best] * np.sqrt((v * v).sum()))
            top = np.lexsort((ids[best], -score))[:k]
            out.append(pd.DataFrame({"query_line": line, "query_id": query, "vec_id": ids[best][top],
                                     "score": score[top]}))
        return pd.concat(out)[columns]

    return run


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 5, candidates: int = 2000) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``queries``, itself excluded.

    ``queries`` are rows of ``index``.  They meet every block of the index; in each block
    the ``candidates`` best by footrule are reranked.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score`` (cosine in double precision); ties go to the smaller
    ``vec_id``.  Rows that repeat an id are rows of their own.
    """
    blocks = -(-index.count() // BLOCK_ROWS) or 1
    chunks = -(-queries.count() // QUERY_ROWS) or 1
    asked = (queries.withColumn("chunk", F.pmod(F.hash("line"), F.lit(chunks)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    there = (index.withColumn("block", F.pmod(F.hash("line"), F.lit(blocks)))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    found = (asked.groupBy("chunk", "block").cogroup(there.groupBy("chunk", "block"))
             .applyInPandas(_search(k, candidates), "query_line long, query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_line").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
