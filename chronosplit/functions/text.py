"""Text helpers: race keys from file names and event-name normalisation."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronosplit.config import EVENT_STD_NAMES


def race_key(file_name: Column | str) -> Column:
    """The race a document file belongs to: its name up to the first dot."""
    return F.substring_index(F.col(file_name) if isinstance(file_name, str) else file_name, ".", 1)


def doc_kind(file_name: Column | str) -> Column:
    """'athletes' or 'issues' from a document file name's ending."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(col.endswith(".athletes.json"), F.lit("athletes"))
            .when(col.endswith(".issues.json"), F.lit("issues")))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters that decompose into one base letter plus combining marks.

    Built from the Unicode database over the Latin blocks, so the mapping is
    the canonical decomposition with the marks dropped.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch)
                           if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    src, dst = _accent_table()
    return F.translate(col, src, dst)


def normalize_event_name(col: Column) -> Column:
    """Trim, lower-case, drop accents and collapse inner white space."""
    cleaned = strip_accents(F.lower(F.trim(col)))
    return F.regexp_replace(F.trim(cleaned), r"\s+", " ")


def event_std(event_name: Column) -> Column:
    """Standard event type ('media', 'maraton') of a raw event name, else null."""
    norm = normalize_event_name(event_name)
    expr = None
    for std, names in EVENT_STD_NAMES.items():
        cond = norm.isin(*names)
        expr = F.when(cond, F.lit(std)) if expr is None else expr.when(cond, F.lit(std))
    return expr.otherwise(F.lit(None).cast("string"))
