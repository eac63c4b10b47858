"""Benchmark decontamination with DataFrame functions only.

A benchmark item contributes windows of 13 consecutive words (one shorter window when
it has fewer).  Every occurrence of a window of L words covers a whole run of k words
that starts at a multiple of k in the document, for k = (L + 1) // 2.  So a document is
first cut into runs, each word hashed once, and the runs are looked up in the small
hash set of benchmark runs.  Only documents with a hit have all their word windows
looked up, and hits are verified on the words themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.llm.tables import broadcast_within, with_any_columns
from chronosplit.session import cut_lineage

WINDOW = 13
_OTHER = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(spaced, " "), "")


def _run_length(length: int) -> int:
    """Length of the runs that find windows of ``length`` words: 7, 4, 2 or 1."""
    return next(k for k in (7, 4, 2, 1) if 2 * k - 1 <= length)


def benchmark_windows(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window_id, length, phrase) and the items (window_id, item_id) they occur in.

    Items without words have no windows.
    """
    listed = benchmark.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    size = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(size - (WINDOW - 1), F.lit(1)))
    each = listed.select("item_id", "w", F.explode(starts).alias("s")).select(
        "item_id", F.slice("w", F.col("s"), WINDOW).alias("p"))
    each = each.select("item_id", F.size("p").alias("length"), F.array_join("p", " ").alias("phrase"),
                       F.xxhash64("p").alias("window_id"))
    saved = cut_lineage(each.distinct(), "benchmark")
    return (saved.select("window_id", "length", "phrase").distinct(),
            saved.select("window_id", "item_id").distinct())


def _runs(windows: DataFrame, k: int, lengths: list[int]) -> DataFrame:
    phrase = F.split("phrase", " ")
    return (windows.where(F.col("length").isin(lengths))
            .select(phrase.alias("p"), F.explode(F.sequence(F.lit(1), F.col("length") - (k - 1))).alias("s"))
            .select(F.xxhash64(F.slice("p", F.col("s"), k)).alias("run")).distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Occurrences of benchmark windows in ``docs``.

    Returns three tables keyed by (``doc_id``, ``text_hash``), so that rows repeating an
    id are judged by their own text: ``n_words`` of every row, the words each hit
    document has inside windows (``n_hit``, and ``covered`` as [first, end) ranges of
    word positions), and its distinct benchmark ``items``.
    """
    windows, items = benchmark_windows(benchmark)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    steps = {k: [n for n in lengths if _run_length(n) == k] for k in {_run_length(n) for n in lengths}}
    key = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))

    def cut(k: int) -> Column:
        whole = F.floor(F.size("w") / k).cast("int")
        return F.when(whole > 0, F.transform(
            F.sequence(F.lit(0), F.greatest(whole - 1, F.lit(0))),
            lambda i: F.xxhash64(F.slice("w", i * k + 1, k)))).alias(f"runs_{k}")

    told = cut_lineage(rows.select(*key, F.size("w").cast("long").alias("n_words"),
                                   *[cut(k) for k in steps]), "runs")
    empty = told.select(*key).limit(0)
    near = reduce(DataFrame.union, [
        told.select(*key, F.explode(f"runs_{k}").alias("run"))
        .join(broadcast_within(cut_lineage(_runs(windows, k, of), "runs")), "run", "left_semi").select(*key)
        for k, of in steps.items()], empty)
    near = cut_lineage(near.distinct(), "near")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
    suspects = rows.join(broadcast_within(near.select(F.col("doc_id").alias("_doc"),
                                                      F.col("text_hash").alias("_hash"))), same, "left_semi")
    sizes = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    placed = (suspects.select(*key, "w", F.explode(sizes).alias("length")).where("size(w) >= length")
              .select(*key, "length", F.posexplode(F.transform(
                  F.sequence(F.lit(1), F.size("w") - F.col("length") + 1),
                  lambda i: F.slice("w", i, F.col("length")))).alias("first", "p")))
    hits = cut_lineage(
        placed.withColumn("window_id", F.xxhash64("p"))
        .join(broadcast_within(cut_lineage(windows, "windows"), 500_000), ["window_id", "length"])
        .where(F.array_join("p", " ") == F.col("phrase"))
        .select(*key, "first", "length", "window_id").distinct(), "hits")
    before = Window.partitionBy(*key).orderBy("first", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("first") + F.col("length")
    fresh = F.greatest(F.col("first"), F.coalesce(F.max(end).over(before), F.lit(0)))
    spans = hits.select(*key, fresh.alias("first"), end.alias("end")).where("end > first")
    covered = spans.groupBy(*key).agg(
        F.sum(F.col("end") - F.col("first")).cast("long").alias("n_hit"),
        F.collect_list(F.struct("first", "end")).alias("covered"))
    found = (hits.select(*key, "window_id").distinct().join(items, "window_id").groupBy(*key)
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return told.select(*key, "n_words"), covered, found


def _keyed(rows: DataFrame, other: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``other`` by id and text, null ids matching each other."""
    there = other.withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    same = rows["doc_id"].eqNullSafe(there["_doc"]) & (rows["text_hash"] == there["_hash"])
    return rows.join(there, same, "left").drop("_doc", "_hash")


def _contaminated(n_words: Column, percent: int) -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """Per row of ``docs``: its words, those inside benchmark windows, and the items found.

    ``contaminated`` marks documents with at least ``percent`` % of their words hit.
    Null and wordless texts have zero words and are clean; ``items_sha256`` is the hash
    of the comma-joined sorted item ids, of an empty text when none occurs.  Rows equal
    in id and text each get a row.
    """
    counts, covered, found = find_contamination(docs, benchmark)
    out = _keyed(_keyed(counts, covered.drop("covered")), found)
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (out.withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                    _contaminated(F.col("n_words"), percent).alias("contaminated")))


@with_any_columns("doc_id", "text")
def decontaminate(docs: DataFrame, benchmark: DataFrame, percent: int = 5, spans: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or with only the hit words cut out of them.

    With ``spans`` every document stays and loses each word inside a benchmark window
    together with the characters before it; other text is untouched.
    """
    counts, covered, _ = find_contamination(docs, benchmark)
    hit = _keyed(covered, counts.distinct())
    if not spans:
        hit = hit.where(_contaminated(F.col("n_words"), percent))
    hit = hit.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "covered")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    if not spans:
        return docs.join(hit, same, "left_anti")
    piece = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    pieces = F.regexp_extract_all("text", F.lit(piece), F.lit(0))
    kept = F.filter(pieces, lambda p, i: ~F.exists("covered", lambda c: (i >= c["first"]) & (i < c["end"])))
    tail = F.regexp_extract("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)
    cut = F.when(F.col("covered").isNull(), F.col("text")).otherwise(
        F.concat(F.array_join(kept, ""), tail))
    return docs.join(hit, same, "left").withColumn("text", cut).select(*docs.columns)
