"""Quality rules kept as a ledger of bits, so that policies cost no second pass.

Every document is measured once.  Each rule turns the measurements into one
bit of ``failed``; measurements and bits are stored together.  A policy is a
named, versioned set of rules, that is a bit mask: applying it, changing it
and asking what each of its rules removes are bitwise expressions over the
ledger and never read a text again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SPACES, utf8_words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capital_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside ``window``-word sequences that occur more than once in the text."""
    if len(words) <= window:
        return 0
    runs = lambda: zip(*(words[i:] for i in range(window)))
    keys = np.fromiter(map(hash, runs()), np.int64, len(words) - window + 1)
    order = np.sort(keys)
    if not (order[1:] == order[:-1]).any():
        return 0
    # Equal hashes are only candidates: the sequences themselves decide.
    again = Counter(runs())
    covered = np.zeros(len(words) + 1, np.int64)
    hit = np.fromiter((again[r] > 1 for r in runs()), bool, len(keys))
    covered[:len(keys)] += hit
    covered[window:] -= hit
    return int((np.cumsum(covered)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; zeros for a missing text."""
    if not text:
        return (0,) * len(MEASURES)
    words = utf8_words(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            sum(len(w) > 1 and w.isupper() for w in words))


@dataclass(frozen=True)
class Rule:
    """A document fails where ``fails``, an SQL condition over the measurements, holds."""

    name: str
    fails: str


#: The position of a rule is its bit: append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule("capitals", "100 * n_capital_words > 40 * n_words"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
)


def mask(*names: str) -> int:
    """The bits of the named rules."""
    known = [r.name for r in RULES]
    return sum(1 << known.index(n) for n in set(names))


#: Versions are never edited, so that a corpus can be traced to what selected it.
POLICIES = {
    "length-and-repetition/1": mask("few_words", "repeated_passages"),
    "web-text/1": mask("few_words", "repeated_passages", "symbols", "repeated_lines", "capitals",
                       "word_length"),
}
DEFAULT_POLICY = "web-text/1"


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, every measurement, and ``failed`` with a bit per rule."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    seen = docs.select(key, measures(text).alias("m")).select(key, "m.*")
    bits = [F.when(F.expr(r.fails), 1 << i).otherwise(0).cast("long") for i, r in enumerate(RULES)]
    return seen.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: str = DEFAULT_POLICY, failed: str | Column = "failed") -> Column:
    """Whether a ledger row satisfies a policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(POLICIES[policy]).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """What each rule of a policy removes, alone and together with others.

    Ledger rows are first counted per pattern of failed bits, of which there
    are few; the rules are then looked up in those patterns.  One row per rule:
    ``removed`` fail it, ``only_here`` fail nothing else and would come back
    without it.
    """
    enforced = POLICIES[policy]
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(enforced).cast("long")).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
             for i, r in enumerate(RULES) if enforced >> i & 1]
    each = patterns.select("bits", "n", F.explode(F.array(*rules)).alias("r")).select("bits", "n", "r.*")
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias
    return each.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0)("removed"),
        count(F.col("bits") == F.col("bit"))("only_here"))


def rule_report(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The ledger with the verdict of a policy beside that of length and repetition alone."""
    base = passes("length-and-repetition/1")
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & passes(policy)).alias("kept"),
        "failed", F.lit(policy).alias("policy"))
