"""Pseudonyms for runners, in tables and inside JSON documents.

A pseudonym is the SHA-256 of a secret key and the id, so a runner has the same one in every
table and document.  It is computed in Python: the key as a SQL value would show in
query plans, which Spark writes to its event logs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections.abc import Callable
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.functions.timefns import iso_date

Rules = dict[tuple, Callable[[str], str]]
ELEMENT = 0
"""Stands for any element of a list in the path of a JSON value."""
PRIVATE_COLUMNS = ("name", "surname", "bib", "chip")
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s"{}\[\]:,]+', re.DOTALL)
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def pseudonym(key: str, runner: str) -> str:
    return hashlib.sha256(f"{key}|{runner}".encode()).hexdigest()


def replace_values(body: str, rules: Rules) -> str:
    """JSON text in which the values at the paths of ``rules`` are replaced by what their rule makes of them.

    All other text stays as it is, so numbers keep every digit and nesting may have any depth.
    """
    parts, done, path, key_next, inside = [], 0, [], False, None
    for token in _TOKEN.finditer(body):
        text, end = token.group(), token.end()
        if text in "}]":
            path.pop()
            key_next = False
            if inside and inside[0] == len(path):
                _, start, rule = inside
                parts += [body[done:start], rule(body[start:end])]
                done, inside = end, None
        elif text == ",":
            key_next = path[-1] != ELEMENT
        elif text == ":":
            key_next = False
        elif key_next:
            path[-1] = json.loads(text, strict=False)
        else:
            rule = rules.get(tuple(path)) if not inside and len(path) < 6 else None
            if text in "{[":
                if rule:
                    inside = len(path), token.start(), rule
                path.append(ELEMENT if text == "[" else "")
                key_next = text == "{"
            elif rule:
                parts += [body[done:token.start()], rule(text)]
                done = end
    return "".join([*parts, body[done:]])


def _plain_text(value: str) -> str:
    """A JSON value as an id is written in tables: strings unquoted, numbers as decimals."""
    if value.startswith('"'):
        return json.loads(value, strict=False)
    if re.fullmatch(r"-?[0-9.]+[eE]?[-+]?[0-9]*", value) and not value.lstrip("-").isdigit():
        return f"{Decimal(value).normalize():f}"
    return value


def _birth_year(value: str) -> str:
    """The year, as text, of a real date written YYYY-MM-DD; null for anything else."""
    text = _plain_text(value)
    try:
        return json.dumps(text[:4]) if value.startswith('"') and _DATE.fullmatch(text) and dt.date.fromisoformat(text) else "null"
    except ValueError:
        return "null"


def document_rules(kind: str, key: str) -> Rules:
    """What to replace in the documents of ``kind``, 'athlete' or 'issue'."""
    def null(_: str) -> str:
        return "null"

    def hide(value: str) -> str:
        return value if value == "null" else json.dumps(pseudonym(key, _plain_text(value)))

    def person(*at) -> Rules:
        return {(*at, "name"): null, (*at, "surname"): null, (*at, "birthdate"): _birth_year,
                (*at, "events", ELEMENT, "chip"): null}

    if kind == "athlete":
        return {("id",): hide, **person()}
    # An issue stands alone or in a list.
    return {("athlete_id",): hide, **person("data"),
            (ELEMENT, "athlete_id"): hide, **person(ELEMENT, "data")}


def pseudonymous_documents(docs: DataFrame, kind: str, key: str) -> DataFrame:
    """``docs`` with pseudonyms for runners and without names, chips and exact birthdates.

    Bodies that are not JSON stay as they are, as no scan finds a runner in them.
    """
    rules = document_rules(kind, key)

    def rewrite(body: str | None) -> str | None:
        try:
            json.loads(body)
        except (TypeError, ValueError):
            return body
        except RecursionError:
            pass  # nested very deep, which is no fault
        return replace_values(body, rules)

    @F.pandas_udf("string")
    def without_names(bodies: pd.Series) -> pd.Series:
        return bodies.map(rewrite)

    return docs.withColumn("body", without_names("body"))


def pseudonymous_table(table: DataFrame, key: str) -> DataFrame:
    """``table`` with pseudonyms as ``athlete_id``, the year alone as ``birthdate``, and no names, bibs or chips."""
    @F.pandas_udf("string")
    def renamed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda runner: None if runner is None else pseudonym(key, runner))

    table = table.drop(*PRIVATE_COLUMNS).withColumn("athlete_id", renamed("athlete_id"))
    if "birthdate" not in table.columns:
        return table
    return table.withColumn("birthdate", F.when(iso_date(F.col("birthdate")).isNotNull(), F.substring("birthdate", 1, 4)))
