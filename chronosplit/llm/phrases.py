"""Phrases whose words belong together, by comparing phrase counts with those of their parts.

Counting keeps only phrases that occur often.  A phrase can be frequent only if the phrases
one word shorter inside it are, so lengths are counted one after another, and each pass
skips the places where a shorter phrase was too rare.  What is frequent so far travels as a
bit table of bounded size, which may let rare phrases through but never stops a frequent
one; the last pass counts the words themselves, so no hash decides a result.

The counts then form two streams.  One is in the order of the words, where a phrase stands
beside its beginnings, the other in the order of its endings.  Merging each stream with the
counts gives the left part, the right part and the extensions of every phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.llm.words import ngram_hashes
from chronosplit.session import cut_lineage

CHUNK_BYTES = 2**22
HELD_PHRASES = 2**18
"""A task adds up the counts of its chunks while a language has no more phrases than this."""
LEAST_BITS, MOST_BITS = 16, 30
"""A bit table takes up to 128 MB; beyond some hundred million frequent phrases it only lets more through."""
UNKNOWN = "und"
_PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)

COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
worded AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM worded),
counted AS (
  SELECT lang, k, w[i:i + k - 1] AS phrase, count(*) AS f
  FROM starts, (SELECT unnest([1, 2, 3, 4, 5]) AS k) WHERE i + k - 1 <= len(w) GROUP BY ALL),
frequent AS (SELECT * FROM counted WHERE f >= 100),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE k = 1 GROUP BY lang),
cuts AS (SELECT lang, phrase, k, f, unnest(range(1, k)) AS cut FROM frequent WHERE k > 1),
scored AS (
  SELECT c.lang, c.phrase, c.k, c.f AS a, l.f AS l, r.f AS r, n, cut,
         ((1000::HUGEINT * c.f * n) // (l.f::HUGEINT * r.f))::BIGINT AS score
  FROM cuts c JOIN totals USING (lang)
  JOIN frequent l ON l.lang = c.lang AND l.phrase = c.phrase[:cut]
  JOIN frequent r ON r.lang = c.lang AND r.phrase = c.phrase[cut + 1:]),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
inside AS (
  SELECT DISTINCT f.lang, f.phrase[s:s + m - 1] AS phrase, f.f
  FROM frequent f, (SELECT unnest([1, 2, 3, 4]) AS s), (SELECT unnest([2, 3, 4]) AS m) WHERE m < k AND s + m - 1 <= k),
kept AS (SELECT * FROM lowest o WHERE NOT EXISTS (
  FROM inside i WHERE i.lang = o.lang AND i.phrase = o.phrase AND 100 * i.f >= 100 * o.a))
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')))::INT AS rank,
       array_to_string(phrase, ' ') AS phrase, a, l, r, n, score
FROM kept QUALIFY rank <= 2000
"""


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of some texts of one language at a time, with ``.`` between pieces."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            part, held = [], 0
            for k, text in enumerate(texts):
                part.append(text.encode("utf-8", "surrogatepass"))
                held += len(part[-1])
                if held >= CHUNK_BYTES or k + 1 == len(texts):
                    yield lang, b".".join(part).lower().translate(_PIECE_ENDS).replace(b".", b" . ").split()
                    part, held = [], 0


class _Places:
    """The places of a chunk where a phrase begins that may still be frequent."""

    def __init__(self, lang: str, words: list[bytes], tables: list[Broadcast]) -> None:
        self.codes, self.known = pd.factorize(np.array(words, object))
        seed = pd.util.hash_array(np.array([lang], object))[0]
        self.hashes = (pd.util.hash_array(self.known, categorize=False) ^ seed)[self.codes] if words else np.empty(0, np.uint64)
        self.open = np.array([w != b"." for w in self.known], bool)[self.codes]
        self.tables, self.length = tables, 1

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Open places and the hash of the phrase at each."""
        at = np.flatnonzero(self.open)
        key = ngram_hashes(self.hashes, self.length)[at]
        if self.length <= len(self.tables):
            table = self.tables[self.length - 1].value
            bit = key >> np.uint64(64 - int(len(table) * 8).bit_length() + 1)
            known = (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            self.open[at[~known]] = False
            at, key = at[known], key[known]
        return at, key

    def lengthen(self) -> None:
        """Go on to phrases one word longer: both shorter phrases inside must still be open."""
        self.open, self.length = self.open[:-1] & self.open[1:], self.length + 1


def _bit_table(keys: DataFrame) -> np.ndarray:
    """Bits of the leading part of each key, sized by their number and made by Spark in slices of 4 KB."""
    bits = min(max(LEAST_BITS, (16 * keys.count()).bit_length()), MOST_BITS)
    place = F.shiftrightunsigned("key", 64 - bits) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(place).alias("slice"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros((2**bits // 2**15, 2**12), np.uint8)
    for row in rows:
        table[row["slice"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def _count_keys(length: int, tables: list[Broadcast]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _chunks(batches):
            places = _Places(lang, words, tables)
            for _ in range(length - 1):
                places.keys()
                places.lengthen()
            key, n = np.unique(places.keys()[1], return_counts=True)
            yield pd.DataFrame({"key": key.view(np.int64), "n": n})
    return run


def _phrases_of(lang: str, words: list[bytes], longest: int, tables: list[Broadcast]) -> Iterator[pd.DataFrame]:
    """Phrases of a chunk that may be frequent, with their counts in it, one length after another."""
    places = _Places(lang, words, tables)
    yield pd.DataFrame({"phrase": "", "words": 0, "n": [int(places.open.sum())]})
    names = np.zeros(len(words) + 1, np.int64)
    for length in range(1, longest + 1):
        at, _ = places.keys()
        # The number of the phrase one word shorter and the last word tell phrases apart exactly.
        exact = names[at] * len(places.known) + places.codes[at + length - 1]
        _, first, names[at], n = np.unique(exact, return_index=True, return_inverse=True, return_counts=True)
        texts = [b" ".join(words[k:k + length]).decode("utf-8", "surrogatepass") for k in at[first].tolist()]
        if texts:
            yield pd.DataFrame({"phrase": texts, "words": length, "n": n})
        places.lengthen()


def _count_phrases(longest: int, tables: list[Broadcast]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, chunks in groupby(_chunks(batches), itemgetter(0)):
            held = None
            for _, words in chunks:
                found = pd.concat(_phrases_of(lang, words, longest, tables), ignore_index=True)
                if held is not None:
                    found = (pd.concat([held, found]).groupby("phrase", sort=False, as_index=False)
                             .agg({"words": "first", "n": "sum"}))
                held = found
                if len(held) > HELD_PHRASES:
                    yield held.assign(lang=lang)
                    held = None
            if held is not None:
                yield held.assign(lang=lang)
    return run


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Words are lower-cased (A-Z only) and lie between spaces and tabs; a phrase never spans
    one of ``. , ; : ! ?`` or a line end.  Overlapping occurrences count.  The empty phrase
    (``words`` 0) has one row for each language with words: ``n`` is their number.  Rows
    without a language count as ``und``, null texts as empty.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    tables = []
    for length in range(1, longest):
        keys = cut_lineage(rows.mapInPandas(_count_keys(length, tables), "key long, n long")
                           .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"), "phrase_keys")
        tables = [*tables, docs.sparkSession.sparkContext.broadcast(_bit_table(keys))]
    return cut_lineage(rows.mapInPandas(_count_phrases(longest, tables), "lang string, phrase string, words int, n long")
                       .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                       .where((F.col("n") >= least) | (F.col("words") == 0) & (F.col("n") > 0)), "phrases")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most above chance.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut into a first part
    (``l`` times) and a rest (``r`` times) where that gives the lowest
    floor(1000 * a * n / (l * r)), ``n`` being all words of the language; of equal cuts the
    first counts.  Phrases that never occur outside one and the same longer phrase are left
    out.  Returns lang, rank, phrase, a, l, r, n and score; see ``phrase_counts`` for words.
    """
    counts = phrase_counts(docs, longest, least)
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    long = counts.where("words > 1").withColumnRenamed("n", "a")
    cut = long.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).withColumns({
        "first": F.expr("substring_index(phrase, ' ', cut)"),
        "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    left = part.withColumnsRenamed({"part": "first", "times": "l"}).hint("merge")
    right = part.withColumnsRenamed({"part": "rest", "times": "r"}).hint("merge")
    totals = part.where("part = ''").select("lang", F.col("times").alias("total"))
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * total) div (cast(l as decimal(19, 0)) * r)")
    scored = (cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")))
    # A phrase that is longer by one word is at least as frequent as any that is longer still.
    around = (long.where("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("a")))
    found = (scored.join(around.hint("merge"), ["lang", "phrase", "a"], "left_anti")
             .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"))
    best = (F.desc("score"), F.desc("a"), "phrase")
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    return (found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
