"""Removal of long passages that already occur earlier in the corpus.

A window of 20 words is removed when the same words start earlier, in a smaller
``doc_id`` or before it in its own text.  The corpus is its own reference, so its index
cannot be held whole by every task.  Instead three passes narrow it down, over the first
of each set of equal texts (the others go whole):

1. every window names an anchor, the smallest hash of the 8-word runs inside it; equal
   windows name equal anchors, and neighbouring windows mostly share one.  Counting
   anchors finds those that occur more than once;
2. windows with such an anchor (tested in a bit table of fixed size, which may let some
   others through) are compared by the hash of all their words to find the first of each;
3. texts lose the words covered by windows that are not the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.llm.tables import broadcast_within, with_any_columns
from chronosplit.llm.words import byte_words, each_text, ngram_hashes
from chronosplit.session import cut_lineage

RUN = 8
TABLE_BITS, SLICE_BITS = 27, 15
"""The bit table takes 16 MB; more repeated anchors than that only let more windows through."""
PART_WINDOWS = 2**16
"""A task hands on its windows in parts of about this many, as texts full of repeats have very many."""


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window: the least hash of its runs of ``RUN`` words."""
    low, width, need = ngram_hashes(hashes, RUN), 1, window - RUN + 1
    while 2 * width <= need:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = need - width
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _named(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.empty(0, np.uint64)]
            for hashes in each_text(batch["text"].tolist()):
                if len(hashes) < window:
                    continue
                named, whole = anchors(hashes, window), ngram_hashes(hashes, window)
                parts.append(named[np.append(True, named[1:] != named[:-1])])
                order = np.argsort(whole)
                again = order[1:][whole[order[1:]] == whole[order[:-1]]]
                parts.append(np.repeat(np.unique(named[again]), 2))
            anchor, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pd.DataFrame({"anchor": anchor.view(np.int64), "n": n})
    return run


def _bit_table(anchor: DataFrame) -> np.ndarray:
    """Bits of the leading part of each anchor, as bytes; made in slices by Spark."""
    def fill(key: tuple[int], groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        on = np.zeros(2**SLICE_BITS, np.uint8)
        for group in groups:
            on[group["bit"]] = 1
        yield pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(on).tobytes()]})

    place = F.shiftrightunsigned("anchor", 64 - TABLE_BITS)
    rows = (anchor.select(F.shiftright(place, SLICE_BITS).cast("int").alias("slice"),
                          F.pmod(place, F.lit(2**SLICE_BITS)).cast("int").alias("bit")).distinct()
            .groupBy("slice").applyInPandas(fill, "slice int, bits binary").collect())
    table = np.zeros((2**(TABLE_BITS - SLICE_BITS), 2**SLICE_BITS // 8), np.uint8)
    for row in rows:
        table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def _rows(batch: pd.DataFrame, parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row for each window of ``parts``: (place of the text in ``batch``, hashes, starts)."""
    keys, found, starts = zip(*parts, strict=True)
    out = batch[["doc_id", "text_key"]].iloc[np.repeat(keys, [len(at) for at in starts])].reset_index(drop=True)
    return out.assign(window=np.concatenate(found).view(np.int64), start=np.concatenate(starts))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, starts) of the windows of each text that also start earlier."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    counted = (docs.select("text").mapInPandas(_named(window), "anchor long, n long")
               .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    shared = docs.sparkSession.sparkContext.broadcast(_bit_table(counted))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        for batch in batches:
            parts, held = [], 0
            for k, hashes in enumerate(each_text(batch["text"].tolist())):
                if len(hashes) < window:
                    continue
                place = anchors(hashes, window) >> np.uint64(64 - TABLE_BITS)
                at = np.flatnonzero(table[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))) & np.uint64(1))
                if len(at):
                    parts.append((k, ngram_hashes(hashes, window)[at], at))
                    held += len(at)
                if held >= PART_WINDOWS:
                    yield _rows(batch, parts)
                    parts, held = [], 0
            if parts:
                yield _rows(batch, parts)

    kind = dict(docs.dtypes)["doc_id"]
    there = cut_lineage(rows.mapInPandas(candidates, f"doc_id {kind}, text_key long, window long, start int"),
                        "windows")
    place = F.struct("doc_id", "start")
    # Saved, so that the join reads both sides straight from a shuffle and Spark can split a very common window.
    first = cut_lineage(there.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first <> last").drop("last"), "first_windows")
    return (there.join(first, "window").where(place > F.col("first"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")))


@with_any_columns("doc_id", "text")
def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without the words of passages that occur earlier, as ``kept_text``.

    Words lie between ASCII white space and are compared as they are; kept words are
    joined by one space.  Adds ``n_words``, ``n_removed`` and ``kept_text``; other columns
    stay.  Null texts have no words, and texts shorter than a window stay whole.  Rows
    equal in id and text are one document and keep the same words.
    """
    keyed, here = docs.withColumn("_key", F.xxhash64("text")), F.struct("doc_id")
    equal = cut_lineage(keyed.groupBy("_key").agg(F.min(here).alias("_first"), F.max(here).alias("_last"))
                        .where("_first <> _last").select(F.col("_key").alias("_equal"), "_first"), "copies")
    keyed = (keyed.join(broadcast_within(equal), F.col("_key") == F.col("_equal"), "left")
             .withColumn("_copy", F.coalesce(here > F.col("_first"), F.lit(False))).drop("_equal", "_first"))
    found = cut_lineage(repeated_windows(keyed.where("not _copy"), window), "repeats")
    there = found.withColumnsRenamed({"doc_id": "_doc", "text_key": "_text_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_text_key"))
    hit = broadcast_within(there.select("_doc", "_text_key"))
    touched = keyed.join(hit, same, "left_semi").join(there, same).drop("_doc", "_text_key")
    whole = keyed.join(hit, same, "left_anti").withColumn("starts", F.lit(None).cast("array<int>"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, copy, starts in zip(batch["text"], batch["_copy"], batch["starts"], strict=True):
                words = byte_words(text)
                counts.append(len(words))
                if copy and len(words) >= window:
                    words = []
                elif starts is not None:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, np.asarray(starts) + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield batch.drop(columns=["_key", "_copy", "starts"]).assign(n_words=counts, n_removed=removed, kept_text=kept)

    schema = docs.selectExpr("*", "0L n_words", "0L n_removed", "'' kept_text").schema
    return touched.unionByName(whole).mapInPandas(cut, schema)
