"""Near-duplicate documents by MinHash: hashed shingle sets, banded signatures, exact confirmation.

Documents with equal shingle sets are one node.  Nodes that agree in a band share a
bucket and are candidates.  Candidates are confirmed on their full sets in two steps
that never list all pairs of a bucket:

1. every node is compared with the smallest node of its buckets, which joins most of
   a large group of copies at linear cost;
2. buckets that still hold several components compare nodes of different components,
   in blocks of bounded size, and report only links that join components.

The components of the links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronosplit.llm.components import components
from chronosplit.llm.tables import broadcast_within, with_any_columns
from chronosplit.llm.words import each_text, ngram_hashes
from chronosplit.session import cut_lineage

BANDS, ROWS = 30, 5
"""At similarity 0.8 two sets share no band with probability (1 - 0.8^5)^30 = 7e-6."""
ESTIMATE_SLACK = 0.16
"""Signature agreement may fall this far (4.9 standard errors) below the threshold."""
BLOCK = 500
"""Most nodes of a bucket that one comparison task holds from either side."""

_draw = np.random.default_rng(20240229)
_A = _draw.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; of all its words when there are fewer."""
    for hashes in each_text(texts, lower=True):
        yield np.unique(ngram_hashes(hashes, min(words, max(len(hashes), 1))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a shingle set."""
    low = np.full(len(_A), 2**32 - 1, np.uint64)
    high = shingles >> np.uint64(32)
    for k in range(0, len(high), 4096):
        part = (_A[:, None] * high[k:k + 4096] + _B[:, None]) >> np.uint64(32)
        np.minimum(low, part.min(axis=1), out=low)
    return low.astype(np.uint32)


def _describe(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"].tolist(), words):
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                mins = signature(shingles)
                bands = np.ascontiguousarray(ngram_hashes(mins.astype(np.uint64), ROWS)[::ROWS])
                rows.append((len(shingles), _node(shingles), mins.tobytes(), bands.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "mins", "bands"], dtype=object)
            out["node"] = pd.array(out["node"].tolist(), "Int64")
            out["n_shingles"] = out["n_shingles"].astype("int64")
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), out], axis=1)
    return run


def _node(shingles: np.ndarray) -> int:
    """The node of a shingle set: a hash of all its members."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].tolist(), words))
            yield pd.DataFrame({"node": [_node(s) for s in sets], "shingles": [s.tobytes() for s in sets]})
    return run


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = np.concatenate((a, b))
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _confirm(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hit = [_linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                   for a, b in zip(batch["a"], batch["b"], strict=True)]
            yield batch.loc[hit, ["u", "v"]]
    return run


def _pairs(group: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Positions of candidate pairs of one block that no other bucket or block compares.

    Both nodes are in different components, agree in no earlier band, and their
    signatures allow the similarity asked for.
    """
    mins = np.stack([np.frombuffer(x, np.uint32) for x in group["mins"]])
    label, side = group["component"].to_numpy(), group["side"].to_numpy()
    band, one = int(group["band"].iloc[0]), group["left"].iloc[0] == group["right"].iloc[0]
    need = (percent / 100 - ESTIMATE_SLACK) * mins.shape[1]
    for i in range(len(group)):
        if one:
            others = np.arange(i + 1, len(group))
        elif side[i] == group["left"].iloc[0]:
            others = np.flatnonzero(side != side[i])
        else:
            continue
        others = others[label[others] != label[i]]
        same = mins[others] == mins[i]
        keep = same.sum(axis=1) >= need
        if band:
            keep &= ~same[:, :band * ROWS].reshape(len(others), band, ROWS).all(axis=2).any(axis=1)
        for j in others[keep]:
            yield i, int(j)


def _survivors(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        kept = sorted({k for pair in _pairs(group, percent) for k in pair})
        return group.iloc[kept]
    return run


def _join_components(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        root = {c: c for c in group["component"]}

        def top(c: int) -> int:
            while root[c] != c:
                c = root[c]
            return c

        node, label, links = group["node"].to_numpy(), group["component"].to_numpy(), []
        for i, j in _pairs(group, percent):
            a, b = top(label[i]), top(label[j])
            if a != b and _linked(sets[i], sets[j], percent):
                root[max(a, b)] = min(a, b)
                links.append((node[i], node[j]))
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")
    return run


def _across(shared: DataFrame, nodes: DataFrame, labels: DataFrame, sets: DataFrame,
            percent: int) -> DataFrame:
    """Links between nodes of one bucket that lie in different components."""
    key = ["band", "value"]
    labelled = (shared.join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    mixed = (labelled.groupBy(*key)
             .agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                  F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
             .where("lo <> hi").drop("lo", "hi"))
    side = F.pmod(F.hash("node"), F.col("blocks"))
    placed = (labelled.join(mixed, key).withColumn("side", side)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*key, "node", "component", "side", F.least("side", "other").alias("left"),
                      F.greatest("side", "other").alias("right"))
              .join(nodes.select("node", "mins"), "node"))
    block = [*key, "left", "right"]
    kept = cut_lineage(placed.groupBy(*block).applyInPandas(_survivors(percent), placed.schema),
                       "candidates")
    return (kept.join(sets, "node").groupBy(*block)
            .applyInPandas(_join_components(percent), "u long, v long"))


def _row_key() -> Column:
    """Order of rows inside a group: by ``doc_id``, nulls last, then by text."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row's ``doc_id``, ``text_key`` and ``n_shingles``, and the ``first`` row key of its group.

    ``first`` is null for texts without shingles, which have no group.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    told = cut_lineage(rows.mapInPandas(
        _describe(words), f"doc_id {dict(rows.dtypes)['doc_id']}, text_key long, n_shingles long, node long, "
                          "mins binary, bands array<long>"), "signatures")
    nodes = cut_lineage(told.where("node is not null").groupBy("node").agg(
        F.min(_row_key()).alias("first"), F.first("mins").alias("mins"),
        F.first("bands").alias("bands")), "nodes")
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = (banded.groupBy("band", "value")
               .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
               .where("pivot <> last").drop("last"))
    shared = cut_lineage(banded.join(buckets, ["band", "value"]), "buckets")
    wanted = cut_lineage(
        told.join(shared.select("node").distinct(), "node").groupBy("node")
        .agg(F.min("text_key").alias("text_key")).select("text_key"), "wanted")
    texts = rows.join(broadcast_within(wanted), "text_key", "left_semi").select("text_key", "text")
    sets = cut_lineage(texts.dropDuplicates(["text_key"]).mapInPandas(_sets(words), "node long, shingles binary"),
                       "shingles")
    star = (shared.where("node <> pivot").select(F.col("pivot").alias("u"), F.col("node").alias("v"))
            .distinct())
    found = (star.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u")
             .join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
             .mapInPandas(_confirm(percent), "u long, v long"))
    links = cut_lineage(found, "links")
    labels = cut_lineage(components(links), "components")
    links = links.union(_across(shared.drop("pivot"), nodes, labels, sets, percent))
    labels = cut_lineage(components(links), "components")
    grouped = nodes.select("node", "first").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first").alias("first"))
    ends = grouped.drop("first").join(least, "component").select("node", "first")
    return told.select("doc_id", "text_key", "n_shingles", "node").join(ends, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest ``doc_id`` that links lead to, itself included) and ``kept`` (``doc_id``
    equals ``component_id``).  Null, empty and white-space texts have no shingles and
    stay alone.  Rows that repeat a ``doc_id`` are grouped by their own texts; a null
    ``doc_id`` is kept only in a group without any other.
    """
    return (_grouped(docs, words, percent)
            .select("doc_id", "n_shingles",
                    F.when(F.col("first").isNull(), F.col("doc_id"))
                    .otherwise(F.col("first.doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


@with_any_columns("doc_id", "text")
def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text together, so unrelated texts under one
    ``doc_id``, or under none, all stay.  Of rows that repeat both one stays.  Columns
    are unchanged.
    """
    row = [F.col("doc_id").alias("_doc"), F.col("text_key").alias("_hash")]
    told = cut_lineage(_grouped(docs, words, percent).select(
        *row, (F.col("first").isNull() | (_row_key() == F.col("first"))).alias("kept")), "kept")
    gone = told.where("not kept").select("_doc", "_hash").distinct()
    again = told.where("kept").groupBy("_doc", "_hash").count().where("count > 1").drop("count")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    left = docs.join(broadcast_within(cut_lineage(gone, "gone")), same, "left_anti")
    repeated = broadcast_within(cut_lineage(again, "repeated"))
    return left.join(repeated, same, "left_anti").union(
        left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
