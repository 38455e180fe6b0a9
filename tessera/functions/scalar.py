"""Column expressions shared by the jobs.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes but Spark's trim() does not: every
# Unicode white-space code point.
_WS_CLASS = r"[\s\p{Z}\x{0085}\x{001C}-\x{001F}]"
_STRIP_RE = rf"^{_WS_CLASS}+|{_WS_CLASS}+$"

# A word token: a run of two or more Unicode letters, digits or underscores.
# Java's \w is ASCII-only by default, so the classes are spelled out.
TOKEN_RE = r"[\p{L}\p{N}_]{2,}"
WORD_RE = r"[\p{L}\p{N}_]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding Unicode white space, like Python's ``str.strip``."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def parse_timestamp(c: str | Column, dayfirst: bool = False) -> Column:
    """Parse ``M/d/yyyy H:mm`` (or ``d/M/yyyy H:mm``) text; junk becomes null."""
    fmt = "d/M/yyyy H:mm" if dayfirst else "M/d/yyyy H:mm"
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col_of(c).cast("date"), "month")


def month_index(c: str | Column) -> Column:
    """``year * 12 + month``: months become consecutive integers."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c)


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def round_ratio_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Works on integers (sums and counts) with integer division only, so there
    is no intermediate rounding step that could move a value across a half.
    Returns a decimal with ``scale`` digits; null when ``den`` is 0 or null.
    """
    num, den = col_of(num).cast("bigint"), col_of(den).cast("bigint")
    factor = 10 ** scale
    q = F.when(den != 0, int_div(F.abs(num) * (2 * factor) + den, den * 2))
    signed = F.when(num < 0, -q).otherwise(q)
    return (signed / F.lit(factor)).cast(f"decimal(38,{scale})")


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative longs, computed exactly in decimals."""
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("decimal(38,0)")


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays of equal length."""
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(dot(a, a))



def argmax(a: str | Column) -> Column:
    """0-based index of the largest element, the lowest index on ties."""
    a = col_of(a)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def sigmoid(c: str | Column) -> Column:
    return 1.0 / (1.0 + F.exp(-col_of(c)))


def null_if_nan(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def json_field(c: str | Column, field: str, default=None) -> Column:
    """A top-level field of a JSON object held as text, or ``default`` when absent or null."""
    value = F.get_json_object(col_of(c), f"$.{field}")
    return value if default is None else F.coalesce(value, F.lit(default))


def recode(c: str | Column, mapping: dict, default=None) -> Column:
    """Map values through a fixed dictionary; unmapped values become ``default`` (or stay)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    looked = F.try_element_at(m, col_of(c))
    return F.coalesce(looked, F.lit(default) if default is not None else col_of(c))


def add_days(c: str | Column, days: int) -> Column:
    return F.date_add(col_of(c), days)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days between two timestamps, truncated."""
    return F.timestamp_diff("DAY", col_of(start), col_of(end))


def json_integer(c: str | Column, field: str) -> Column:
    """A top-level field of a JSON object held as text when it is an integer of 64 bits, else null."""
    value = F.try_variant_get(F.try_parse_json(col_of(c)), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6371.0) -> Column:
    """Distance between two places given in degrees, on a sphere of the size of the earth."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    across = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) * half(lon1, lon2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat1, lat2) * half(lat1, lat2) + across)))
