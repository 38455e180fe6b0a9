"""Personal data in texts: strict patterns, and boosted trees for what they miss.

Four patterns with checks (part range, check digit, number of digits) find
addresses, cards and phone numbers in their usual forms.  Numbers in other forms
are found in two steps.  Generators with high recall propose spans, which may
overlap: any grouped number, and any unbroken one.  Gradient
boosted trees then judge each span by its format and its context, and those
above a calibrated threshold are reported too.

The trees are trained on number formats whose meaning is known, filled with
random digits.  Fitted trees become an SQL expression, so scanning is a map
over the documents without Python, join or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 24
TREES = 12
DEPTH = 3
EXAMPLES = 4000
PRECISION = 0.99

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
PLACES_TYPE = "array<struct<start: int, end: int, match: string, before: string, after: string>>"


def _ip_parts(match: Column) -> Column:
    short = lambda p: F.ltrim(p, F.lit("0"))
    return F.forall(F.split(match, r"\."), lambda p: (F.length(short(p)) <= 3)
                    & (F.coalesce(short(p).try_cast("int"), F.lit(0)) <= 255))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


@dataclass(frozen=True)
class Pattern:
    """A form of personal data; matches that fail ``check`` are dropped.

    Possessive quantifiers (``++``) match the same here as greedy ones and need
    no stack on long runs.  A start inside a run whose first character failed
    would fail as well; the lookbehinds skip it, which keeps long runs linear.
    Texts without ``sign`` are not searched.
    """

    kind: str
    regex: str
    check: Callable[[Column], Column]
    sign: str


PATTERNS = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda m: F.lit(True), "@"),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_parts, "."),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++",
            lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m)), ""),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), "+"),
)
KINDS = tuple(p.kind for p in PATTERNS)

CUES = "phone|tel|call|mobile|fax|contact|ssn|social|card|account|iban|passport"
THINGS = "order|isbn|version|date|page|ref|invoice|total|year|model|part|room"
#: Any number in groups, and any unbroken number.
GENERATORS = (r"(?<![0-9])\(?[0-9]++(?:[\x20().-]{1,2}[0-9]++)++", r"[0-9]{7,}+")

#: Number formats (d is a digit) that identify a person, and formats of other things.
PERSONAL = ("(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "0ddd ddddddd", "dd dd dd dd dd",
            "ddd-dd-dddd", "dddd dddd dddd dddd", "dddd-dddd-dddd-dddd", "dddd dddddd ddddd",
            "dddddddddd")
OTHER = ("19dd-dd-dd", "20dd-dd-dd", "dd.dd.20dd", "dd-dd-19dd", "d.dd.d", "dd.dd", "ddd.ddd.ddd.ddd", "d.ddd.ddd",
         "97d-d-dd-dddddd-d", "19dd-20dd", "dd dd", "ddd ddd", "dddddd", "d-d", "dd.d.dddd", "ddd (dd)",
         "dddddddddd", "dddddddd")
PERSONAL_CONTEXT = ("call me at ", "phone: ", "my tel. ", "SSN ", "card ", "or write to us, ", "and ", "is ")
OTHER_CONTEXT = ("order ", "ISBN ", "version ", "on ", "page ", "ref. ", "total ", "and ", "is ")


def places(text: Column, regex: str, check: Callable[[Column], Column]) -> Column:
    """Where ``regex`` matches and ``check`` holds, with the characters around.

    Splitting a text at the matches gives what lies between them, and the
    lengths of both add up to the positions, in characters.
    """
    matches, between = F.regexp_extract_all(text, F.lit(regex), F.lit(0)), F.split(text, regex)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(PLACES_TYPE).alias("found"))
    # Zipped, not looked up by index: a lambda would split the text again for every match.
    steps = F.zip_with(F.zip_with(matches, between, lambda m, b: F.struct(m.alias("match"), b.alias("before"))),
                       F.slice(between, F.lit(2), F.size(between)),
                       lambda x, a: F.struct(x["match"].alias("match"), x["before"].alias("before"), a.alias("after")))

    def step(sums: Column, x: Column) -> Column:
        first = sums["at"] + F.length(x["before"])
        last = first + F.length(x["match"])
        place = F.struct(first.alias("start"), last.alias("end"), x["match"].alias("match"),
                         F.right(x["before"], F.lit(CONTEXT)).alias("before"),
                         F.left(x["after"], F.lit(1)).alias("after"))
        # What follows the last match comes as a step without a match.
        found = F.when(x["match"].isNotNull() & check(x["match"]), F.concat(sums["found"], F.array(place)))
        return F.struct(last.alias("at"), found.otherwise(sums["found"]).alias("found"))

    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step)["found"]).otherwise(
        F.array().cast(PLACES_TYPE))


def features(place: Column) -> list[Column]:
    """What the trees see of a proposed span: its format first, then its context."""
    match, before = place["match"], F.lower(place["before"])
    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    return [c.cast("double") for c in (
        F.length(_digits(match)), F.size(groups), F.length(F.get(groups, F.lit(0))),
        F.length(F.element_at(groups, -1)), F.startswith(match, F.lit("(")), F.contains(match, F.lit(".")),
        match.rlike(r"\b(19|20)[0-9]{2}\b"), before.rlike(rf"\b({CUES})\b"), before.rlike(rf"\b({THINGS})\b"),
        before.rlike(r"[\w.+@-]$") | place["after"].rlike(r"[\w@]"))]


def examples(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """(place, label): number formats of known meaning in a fitting or neutral context."""
    pick = lambda options, salt: F.get(F.array(*map(F.lit, options)), F.pmod(
        F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int"))
    personal = F.pmod("id", F.lit(2)) == 0
    rows = spark.range(n, numPartitions=1).select(
        "id", personal.cast("double").alias("label"),
        F.when(personal, pick(PERSONAL, 1)).otherwise(pick(OTHER, 1)).alias("form"),
        F.when(personal, pick(PERSONAL_CONTEXT, 2)).otherwise(pick(OTHER_CONTEXT, 2)).alias("before"))
    filled = F.array_join(F.transform(F.split("form", ""), lambda c, i: F.when(
        c == "d", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), "")
    return rows.select("id", "label", F.struct(
        filled.alias("match"), "before", F.lit(" ").alias("after")).alias("place"))


def _tree(lines: Iterator[str], seen: list[Column]) -> Column:
    """The expression of one printed tree: a condition, both its branches, or a prediction."""
    words = next(lines).strip(" ()").replace("(", "").split()
    if words[0] == "Predict:":
        return F.lit(float(words[1]))
    feature, limit = int(words[2]), float(words[4])
    low = _tree(lines, seen)
    next(lines)  # the opposite condition
    return F.when(seen[feature] <= limit, low).otherwise(_tree(lines, seen))


class SpanJudge:
    """Boosted trees as an expression over a proposed span, with the threshold to report it."""

    def __init__(self, spark: SparkSession) -> None:
        data = examples(spark)
        names = [f"f{i}" for i in range(len(features(F.col("place"))))]
        wide = data.select("id", "label", "place", *(c.alias(n) for n, c in zip(names, features(F.col("place")))))
        held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
        trainer = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1)
        model = trainer.fit(VectorAssembler(inputCols=names, outputCol="features").transform(wide.filter(~held)))
        self.trees = [t.splitlines()[1:] for t in model.toDebugString.split("  Tree ")[1:]]
        self.weights = list(model.treeWeights)
        # The lowest threshold with the wanted precision on formats drawn for this alone.
        steps = [i / 20 for i in range(10, 20)]
        score, right = self.score(F.col("place")), F.col("label") == 1
        counts = wide.filter(held).select(score.alias("s"), right.alias("r")).agg(*(
            F.avg(F.when(F.col("s") >= t, F.col("r").cast("double"))) for t in steps)).first()
        self.threshold = next((t for t, p in zip(steps, counts) if p is not None and p >= PRECISION), 1.0)

    def score(self, place: Column) -> Column:
        """Probability that a span is personal."""
        seen = features(place)
        total = F.lit(0.0)
        for weight, lines in zip(self.weights, self.trees):
            total = total + F.lit(weight) * _tree(iter(lines), seen)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * total))


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"),
                                                 p["end"].alias("end"))).cast(SPANS_TYPE)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``judged``, arrays of (kind, start, end) in characters.

    ``strict`` holds what the patterns find, by kind and start; ``judged``, of
    kind "number", what the trees add outside of those.  Both are empty for
    missing texts.  Existing columns of these names are replaced.
    """
    judge = SpanJudge(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    strict = [F.when(F.contains(whole, F.lit(p.sign)), _spans(p.kind, places(whole, p.regex, p.check)))
              .otherwise(F.array().cast(SPANS_TYPE)) for p in PATTERNS]
    enough = lambda m: F.length(_digits(m)).between(7, 19)
    proposed = F.concat(*(places(whole, g, enough) for g in GENERATORS))
    outside = lambda p: ~F.exists("strict", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))
    chosen = F.filter("_proposed", lambda p: outside(p) & (judge.score(p) >= judge.threshold))
    return (docs.withColumn("strict", F.concat(*strict)).withColumn("_proposed", proposed)
            .withColumn("judged", F.array_sort(F.array_distinct(_spans("number", chosen)))).drop("_proposed"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
                        spans_text(F.concat("strict", "judged")).alias("spans"))
