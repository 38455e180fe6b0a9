"""Secret scan: credential patterns plus windows of high character entropy.

Three patterns find credentials that announce themselves (assignments, access
key ids, long hexadecimal runs).  Secrets without a telling form are found by
their randomness: over every candidate string a fixed window slides one
character at a time while the character counts, and from them the Shannon
entropy, are updated for just the two characters that change.  Each character
class has its own window and threshold, since sixteen symbols can never be as
random as sixty-four.  The thresholds of short windows are the entropy that 99
of 100 random strings of the alphabet reach.  An allow-list names strings that look random but are
known to be harmless.  They are cut out before the search, so they hide nothing
around them, and they never suppress what the patterns found.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns whose matches are always reported, in the order that ties are listed.
ASSIGNMENT = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

#: Strings that are random by nature but no secrets.
ALLOWED = (
    r"(?i)example|placeholder|changeme|dummy",
    r"(?<![0-9a-zA-Z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])",  # UUIDs
    r"^[0-9._/+=-]+$",                                        # numbers, dates, versions
    r"(?i)abcdefghij|0123456789",                             # alphabets
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one alphabet, and the entropy from which a window of them is a secret.

    A secret also has to match ``mark``, which tells it from words and paths.
    """

    candidate: str
    window: int
    bits: float
    mark: str = ""


#: Any candidate of any class lies in one of these.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = r"(?=.*[a-z])(?=.*[A-Z])"
CLASSES = (
    CharacterClass(r"[0-9A-Fa-f]{20,}", 20, 3.0),
    CharacterClass(r"[A-Za-z0-9+/_=-]{24,}", 24, 4.0),
    CharacterClass(r"[A-Z2-7]{20,}|[a-z2-7]{20,}", 20, 3.34, r".*[0-9]"),
    CharacterClass(r"[A-Z0-9]{20,}|[a-z0-9]{20,}", 20, 3.4, r".*[0-9]"),
    CharacterClass(r"[A-Za-z0-9]{20,}", 20, 3.64, MIXED + r".*[0-9]"),
    CharacterClass(r"[A-Za-z0-9+/_=-]{20,}", 20, 3.64, MIXED + r".*([A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]+[a-z].*[0-9])"),
)


def random_stretches(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of at least ``bits`` bits per character.

    The entropy of a window of n characters is log2(n) - sum(c * log2(c)) / n
    over its character counts c; moving on by one character changes two counts.
    """
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += weight[c + 1] - weight[c]
        if i < window - 1:
            continue
        first = i - window + 1
        if total <= most:
            if start < 0 or first > end:
                if start >= 0:
                    yield start, end
                start = first
            end = i + 1
        gone = text[first]
        c = counts[gone]
        counts[gone] = c - 1
        total += weight[c - 1] - weight[c]
    if start >= 0:
        yield start, end


def without_allowed(candidate: str, allowed: Sequence[re.Pattern]) -> Iterator[tuple[int, str]]:
    """The parts of ``candidate`` that the allow-list does not name, with where they start."""
    done = 0
    for start, end in sorted(m.span() for a in allowed for m in a.finditer(candidate)):
        if start > done:
            yield done, candidate[done:start]
        done = max(done, end)
    yield done, candidate[done:]


def united(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``stretches`` in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def random_parts(text: str, allowed: Sequence[re.Pattern]) -> Iterator[tuple[int, int]]:
    """What any character class finds in ``text``; stretches may overlap."""
    for m in CANDIDATE.finditer(text):
        for offset, part in without_allowed(m[0], allowed):
            for cls in CLASSES:
                for run in re.finditer(cls.candidate, part):
                    first = m.start() + offset + run.start()
                    for start, end in random_stretches(run[0], cls.window, cls.bits):
                        if re.match(cls.mark, run[0][start:end]):
                            yield first + start, first + end


def secret_spans(text: str | None, allowed: Sequence[re.Pattern] = tuple(map(re.compile, ALLOWED)),
                 ) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in characters, by start and kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    known = list(found)
    found += [("entropy", start, end) for start, end in united(random_parts(text, allowed))
              if not any(s <= start and end <= e for _, s, e in known)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str | None, mark: str = "<secret>") -> str | None:
    """``text`` with every stretch of overlapping secrets replaced by ``mark``."""
    parts, done = [], 0
    for start, end in united(span[1:] for span in secret_spans(text)):
        parts += [text[done:start], mark]
        done = end
    return "".join([*parts, text[done:]]) if parts else text


def secrets_in(text: str | Column) -> Column:
    """Column of the secrets in a text column; an empty array for missing and empty texts."""

    @F.pandas_udf(SPANS_TYPE)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)],
                         na_action=None)

    return scan(text)


def redact_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """Replace the secrets in ``docs`` by a mark; all rows and columns stay.

    A missing text stays missing.  ``length``, where the table has it, is set
    anew for the texts that changed.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    new = docs.withColumn("_clean", clean(F.col(text)))
    if length in docs.columns:
        new = new.withColumn(length, F.when(F.col("_clean") != F.col(text), F.length("_clean"))
                             .otherwise(F.col(length)).cast(docs.schema[length].dataType))
    return new.withColumn(text, F.col("_clean")).select(*docs.columns)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = docs.select("doc_id", secrets_in("text").alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERN_KINDS),
                        F.sha2(spans_text(by_pattern), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
