"""Finding credentials in texts.

An Aho-Corasick automaton finds the few places where a credential can start;
only there a regular expression is tried.  Tokens that carry a checksum are
reported only if it is right.  Bare hexadecimal runs start with no keyword and
are searched for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import table_path

# Kinds in report order; the first three need no checksum.
KINDS = ("assign", "access", "hex", "github", "npm")
PLAIN_KINDS = KINDS[:3]
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Published token prefixes: one letter for each of five sorts of GitHub token, and npm's.
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CHECKED = re.compile(r"[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits, as these tokens end with."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(1)
def _keywords() -> ahocorasick.Automaton:
    """All keywords, those of assignments in every mix of upper and lower case."""
    automaton = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        for letters in product(*({c, c.upper()} for c in word)):
            automaton.add_word("".join(letters), ("assign", len(word)))
    automaton.add_word("AKIA", ("access", 4))
    for prefix, kind in CHECKED_PREFIXES.items():
        automaton.add_word(prefix, (kind, len(prefix)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start, then in the order of ``KINDS``.

    Matches of a kind don't overlap: the leftmost wins, and a match that is
    then dropped as too short still hides what it covers.
    """
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    hits = sorted((last - length + 1, kind) for last, (kind, length) in _keywords().iter(text))
    done = dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start < done[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[2]) >= 8
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= 16
        else:
            match = CHECKED.match(text, start)
            good = match and base62_checksum(match[1]) == match[2]
        if match:
            done[kind] = match.end()
        if good:
            found.append((start, match.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of (kind, start, end); null and empty texts have none."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t or "")] for t in texts])

    return spans(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` over the spans of these three kinds written as
    kind:start:end and joined by commas, and ``spans``, all spans so written.
    """
    documents = spark.read.parquet(table_path(tables, "documents"))
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PLAIN_KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
