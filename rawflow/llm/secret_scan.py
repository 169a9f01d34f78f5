"""Secrets in texts: fixed patterns, and credential values that would be hard to guess.

Behind words such as "password" or "login" a value counts as a secret when guessing it is costly.
The cost is the cheapest way to build the value from parts an attacker would try: common words,
dates, repeated characters, walks over the keyboard and, for what is left, single characters.
Placeholders such as "changeme2024" are cheap and pass; random strings are not.  Addresses, dates and
plain words after "is" are no secrets, whatever their cost.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawflow.llm.bpe import word_file
from rawflow.llm.texts import text_udf

# name=value pairs, access key ids and long hexadecimal strings
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
# a credential word, also as the last part of a name such as DB_PWD or dbPassword, then a separator
# or "is", then the value up to white space, a quote or a plain tag
_CONTEXT = re.compile(r"""(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:password|passwd|passphrase|passcode|pwd|credentials?|login|"""
                      r"""secret|token|api[_ ]?key)\b)["']?\x20*(?:[:=]|\x20is\b)\x20*["']?"""
                      r"""((?:[^\s"'<]|<(?!/?[A-Za-z][\w-]*/?>)){6,})""", re.ASCII)
_CONTEXT_HINTS = ("pass", "pwd", "credential", "login", *_ASSIGN_HINTS)
# values that aren't secret: mail addresses, URLs without user or query, dates and times
_PUBLIC = re.compile(r"""[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}|[a-z]+://[^@?]+"""
                     r"""|\d{4}-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?)?""",
                     re.ASCII).fullmatch
# a sentence that goes on after "is", as in "the password is case-insensitive"
_PROSE = re.compile(r"[A-Za-z]?[a-z]*(?:[-'][a-z]+)*").fullmatch
KINDS = ("assign", "access", "hex", "value")

# words that people use in passwords and placeholders, the most common first
COMMON_WORDS = (
    "password", "pass", "admin", "user", "test", "welcome", "login", "secret", "changeme",
    "example", "letmein", "hello", "love", "master", "dragon", "monkey", "shadow", "sunshine",
    "princess", "football", "baseball", "superman", "batman", "summer", "winter", "spring",
    "autumn", "default", "guest", "root", "demo", "sample", "token", "key", "api", "your", "my",
    "the", "this", "here", "none", "null", "true", "false", "required", "redacted", "hidden",
    "placeholder", "insert", "enter", "value", "string", "field", "reset", "forgot", "please")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0\d|1[0-2])(?:[-/.]?[0-3]\d)?)?"
                   r"|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")
_LEET = str.maketrans("013457@$!", "oieastasi")


@lru_cache(2)
def ranked_words(path: str) -> tuple[dict[str, int], int]:
    """The rank of each word, and the length of the longest: `COMMON_WORDS`, then the whole words of
    three letters or more of a vocabulary file, which lists frequent words first (about 32,000 of
    them).  Every Python worker reads the file itself, so nothing is broadcast."""
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    whole = [m[1] for name in sorted(names, key=names.get)
             if (m := re.fullmatch(r"([a-z]{3,})</w>", name))]
    ranks = {word: rank for rank, word in enumerate(dict.fromkeys((*COMMON_WORDS, *whole)), 1)}
    return ranks, max(map(len, ranks))


def _pieces(value: str, words: dict[str, int], longest: int) -> Iterator[tuple[int, int, float]]:
    """(start, end, log10 of the guesses) for every part an attacker would try at once."""
    low = value.lower()
    plain = low.translate(_LEET)
    run = 0  # where the run of equal characters around i ends
    for i, char in enumerate(value):
        kind = 10 if char.isdigit() else 26 if char.isalpha() and char.isascii() else 33
        yield i, i + 1, log10(kind)
        for j in range(i + 3, min(len(value), i + longest) + 1):
            rank = words.get(low[i:j]) or words.get(plain[i:j])
            if rank:
                changed = (low[i:j] != value[i:j]) + (low[i:j] not in words)
                yield i, j, log10(rank + 1) + 0.6 * changed
        if date := _DATE.match(value, i):
            yield i, date.end(), log10(365 * 120) if date.end() - i > 4 else log10(120)
        if i >= run:
            run = i + 1
            while run < len(value) and value[run] == char:
                run += 1
        if run - i > 2:
            yield i, run, log10(kind * (run - i))
        for row in _KEY_ROWS:
            for line in (row, row[::-1]):
                at, end = line.find(low[i]), i
                while 0 <= at < len(line) and end < len(value) and low[end] == line[at]:
                    at, end = at + 1, end + 1
                if end - i > 2:
                    yield i, end, log10(len(_KEY_ROWS) * 2 * len(row) * (end - i))


def guess_cost(value: str, path: str | None = None,
               enough: float = float("inf")) -> float:
    """log10 of the guesses needed for a value: the least sum over all ways to cut it in parts.
    Each further part doubles the guesses, for the order of the parts.  Words are ranked by the
    vocabulary file at `path`, by default that of `word_file`.  A value that needs `enough`
    or more may be given as `enough`, which saves reading the rest of long ones."""
    best = [0.0] + [float("inf")] * len(value)
    open_end = 0  # the last place reached for less than enough
    for start, end, cost in _pieces(value, *ranked_words(path or word_file())):
        # parts come in order of their start, so best[start] is final
        if start > open_end:
            return enough
        joined = log10(2) if start and end - start > 1 else 0.0
        best[end] = min(best[end], best[start] + cost + joined)
        if best[end] < enough:
            open_end = max(open_end, end)
    return best[-1]


_cached_cost = lru_cache(1 << 12)(guess_cost)


def find_secrets(text: str, least_cost: float = 10.0,
                 path: str | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of `KINDS`."""
    low = text.lower()
    found = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if any(hint in low for hint in _ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if any(hint in low for hint in _CONTEXT_HINTS):
        taken = [(a, b) for a, b, _ in found]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            value = m[1].rstrip(".,;:)")  # marks that end a clause say nothing about the value
            if (not any(a <= start and end <= b for a, b in taken) and not _PUBLIC(value)
                    and not (text.endswith("is ", m.start(), start) and _PROSE(value))
                    and _cached_cost(value, path, least_cost) >= least_cost):
                found.append((start, end, "value"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secrets_in(text: Column | str, least_cost: float = 10.0, path: str | None = None) -> Column:
    """An array of (start, end, kind) for each text, in code points with the end exclusive.

    Kinds: `assign` (a credential name with a value of 8 or more characters), `access` (an access
    key id), `hex` (32 or more hexadecimal digits) and `value` (a value in credential context that
    takes at least 10**least_cost guesses and isn't wholly inside one of the
    others).  Null texts have none.
    `path` is the vocabulary file that ranks common words, by default that of `word_file`.
    """
    path = path or word_file()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind"), s))
                          for s in find_secrets(t.as_py() or "", least_cost, path)] for t in texts], kind)
    return text_udf(run, "array<struct<start:int,end:int,kind:string>>")(text)


def redact(docs: DataFrame, least_cost: float = 10.0, mark: str = "[secret]",
           path: str | None = None) -> DataFrame:
    """The documents with every secret in `text` replaced by `mark`.  A column `n_chars`, if there
    is one, is set to the new length of the texts that changed.  `path` is as in `secrets_in`."""
    path = path or word_file()

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            end, parts = 0, []
            for a, b, _ in find_secrets(text or "", least_cost, path):
                if b > end:
                    parts += [text[end:a], mark] if a >= end else []
                    end = b
            out.append("".join(parts) + text[end:] if parts else text)
        return pa.array(out, pa.string())
    # the row is one column, so no name of its own can clash
    clean = docs.select(F.struct("*").alias("row"), text_udf(run, "string")("text").alias("clean"))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("clean").eqNullSafe(F.col("row.text")), F.col("row.n_chars")) \
            .otherwise(F.length("clean").cast(docs.schema["n_chars"].dataType))
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
