"""Column expressions shared by the jobs: number tests, strict times, string hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c: str | Column) -> Column:
    """True when the text is a whole decimal number (optional leading minus); never null."""
    return F.coalesce(col_(c).rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def non_empty(c: str | Column) -> Column:
    """True when the text is neither null nor the empty string; never null."""
    c = col_(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def try_cast(c: str | Column, type_name: str) -> Column:
    return col_(c).try_cast(type_name)


def strict_timestamp(c: str | Column, formats=("yyyy-MM-dd HH:mm:ss",)) -> Column:
    """Read text as a timestamp with the first format that fits exactly; null otherwise.

    Spark's formatter is strict (no day 32, no month 13), so an impossible date
    gives null instead of rolling over.
    """
    c = col_(c)
    parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


# Time texts of the site activity log: a full time, the same with 'T', or a bare day.
ACTION_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")


def action_timestamp(c: str | Column) -> Column:
    """Action time read as one of the three accepted layouts; the bare day means midnight."""
    c = col_(c)
    return (F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                   F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
            .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


def full_timestamp(c: str | Column) -> Column:
    """Text of the exact layout yyyy-MM-dd HH:mm:ss as a timestamp; null otherwise."""
    c = col_(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def java_string_hash(c: str | Column) -> Column:
    """The 32-bit signed hash h = 31*h + unit over the UTF-16 code units of a string.

    Built from native expressions: the string is encoded as UTF-16BE, split
    into 16-bit units, and folded with 64-bit arithmetic reduced mod 2^32 at
    every step, then re-signed.  Stays inside whole-stage codegen.
    """
    hexed = F.hex(F.encode(col_(c), "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    unit_values = F.transform(
        F.when(n_units > 0, F.sequence(F.lit(0), n_units - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"))
    folded = F.aggregate(unit_values, F.lit(0).cast("long"),
                         lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)))
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")


def java_abs_mod(h: Column, n: int) -> Column:
    """abs(h) % n with 32-bit abs, so -2^31 stays negative (as on the JVM)."""
    h_long = h.cast("long")
    abs32 = F.when(h_long == -2147483648, h_long).otherwise(F.abs(h_long))
    # remainder keeps the sign of the dividend, like the JVM's %
    return (abs32 - (abs32 / n).cast("long") * n).cast("int")


def recode(c: str | Column, mapping: dict, default=None, keep_other: bool = False) -> Column:
    """Map codes to names: ``mapping`` value for a listed code, else the
    original value (``keep_other``) or ``default``."""
    c = col_(c)
    expr = None
    for code, name in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(name)) if expr is None
                else expr.when(c == F.lit(code), F.lit(name)))
    other = c if keep_other else F.lit(default)
    return other if expr is None else expr.otherwise(other)


def shrink_gap(x: str | Column, n: int) -> Column:
    """``x <- 10 * sqrt(x)`` applied ``n`` times (identity when n < 1), in
    closed form ``100 * (x / 100) ^ (2 ^ -n)``."""
    x = col_(x)
    if n < 1:
        return x
    return F.lit(100.0) * F.pow(x / F.lit(100.0), F.lit(2.0 ** -n))


def geomean(c: str | Column) -> Column:
    """Geometric mean as an aggregate, computed in log space: 0 when any value
    is 0, null when any is negative (or there are no values)."""
    c = col_(c).cast("double")
    has_neg = F.max((c < 0).cast("int")) == 1
    has_zero = F.max((c == 0).cast("int")) == 1
    return (F.when(has_neg, F.lit(None).cast("double")).when(has_zero, F.lit(0.0))
            .otherwise(F.exp(F.avg(F.log(F.when(c > 0, c))))))


def zero_pad(c: str | Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` without cutting longer text."""
    c = col_(c).cast("string")
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))
