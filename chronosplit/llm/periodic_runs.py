"""Periodic runs: stretches of a text in which the same words come again and again.

A run has period q when every word equals the word q places before it.  Seen as a table
of word pairs, a run is a diagonal: a lag at which word after word matches.  The search
walks only the matches.  Each place looks up where the words that begin there occurred
last and lengthens the match at that lag; where a match ends and is long enough, it is a
run.

A single frequent word occurs at far too many lags, so a lag q is followed with blocks of
at least q and less than 2q words.  Inside a run of smallest period q such a block occurs
last exactly q words earlier, never closer, so one lookup a place finds the run whole, and
once.  Blocks double in length, and only places whose block occurs again go on to the next
length, which few do in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chronosplit.llm.words import byte_words

CHUNK_WORDS = 2**18
RESULT = ("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def _last_seen(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``at`` (ascending) whose name occurs earlier in it, and how far back it occurred last."""
    order = np.argsort(names, kind="stable")
    again = names[order[1:]] == names[order[:-1]]
    lag = np.zeros(len(at), np.int64)
    lag[order[1:][again]] = (at[order[1:]] - at[order[:-1]])[again]
    seen = np.flatnonzero(lag)
    return at[seen], lag[seen]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and a small number for each of those."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    kept = np.flatnonzero(count[number] > 1)
    return kept, number[kept]


def find_runs(words: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence of numbers, by start, then period.

    A run is as long as its period allows, at least ``least`` words and at least ``repeats``
    (2 or more) times its smallest period.
    """
    at, names = _repeated(words)
    block, found = 1, [np.empty((0, 3), np.int64)]
    while len(at):
        place, lag = _last_seen(names, at)
        fits = (lag <= block) & (2 * lag > block)
        place, lag = place[fits], lag[fits]
        if len(place):
            breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(lag) != 0))
            first, last = np.append(0, breaks + 1), np.append(breaks, len(place) - 1)
            period = lag[first]
            length = place[last] - place[first] + block + period
            long = length >= np.maximum(least, repeats * period)
            found.append(np.column_stack([place[first] - period, length, period])[long])
        # A block of twice the length occurs again only if both of its halves do.
        half = np.minimum(np.searchsorted(at, at + block), len(at) - 1)
        both = np.flatnonzero(at[half] == at + block)
        kept, pair = _repeated(names[both] * (names.max() + 1) + names[half[both]])
        at, names, block = at[both][kept], pair, 2 * block
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(texts: list[list[bytes]], least: int, repeats: int) -> list[np.ndarray]:
    """The runs of each text; equal words of different texts count as different."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    codes, known = pd.factorize(np.array([w for words in texts for w in words], object))
    runs = find_runs(codes + np.repeat(np.arange(len(texts)), sizes) * len(known), least, repeats)
    parts = np.split(runs, np.searchsorted(runs[:, 0], ends[:-1]))
    return [part - [start, 0, 0] for part, start in zip(parts, ends - sizes, strict=True)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, each run cut to its first period."""
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Each document's runs and its text without their repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (by start, then period) and ``collapsed_text``,
    one row for each row of ``docs``.  Words lie between ASCII white space and are compared
    as they are.  ``collapsed_text`` lacks the words that any run holds after its first
    period; its words are joined by one space.  Null and empty texts have no words.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part, held, begin = [], 0, 0
            for k, text in enumerate(batch["text"]):
                part.append(byte_words(text))
                held += len(part[-1])
                if held >= CHUNK_WORDS or k + 1 == len(batch):
                    runs = _runs_of(part, least, repeats)
                    yield pd.DataFrame({
                        "doc_id": batch["doc_id"].iloc[begin:k + 1].reset_index(drop=True),
                        "n_words": [len(words) for words in part],
                        "runs": [[dict(zip(("start", "length", "period"), row, strict=True)) for row in found.tolist()]
                                 for found in runs],
                        "collapsed_text": [_collapsed(*pair) for pair in zip(part, runs, strict=True)]})
                    part, held, begin = [], 0, k + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, {RESULT}")
