"""Small column helpers: text tests, rule chains, bands and exact rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains(c, text: str) -> Column:
    """Case-sensitive substring test (SQL ``LIKE '%text%'`` without wildcards)."""
    return col(c).contains(text)


def first_match(rules: Sequence[tuple[Column, str]], otherwise: str | None = None) -> Column:
    """Label of the first rule whose condition holds, like a searched SQL ``CASE``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise).cast("string")
    return expr.otherwise(F.lit(otherwise).cast("string"))


def band(value, lower_bounds: Sequence, labels: Sequence[str]) -> Column:
    """Label of the band whose inclusive lower bound is the largest one <= value.

    Values under the first bound take the first label."""
    value = col(value)
    expr = F.lit(labels[0])
    for bound, label in zip(lower_bounds[1:], labels[1:]):
        expr = F.when(value >= F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def ratio(num, den) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct_one_decimal(num, den) -> Column:
    """100 * num / den rounded half-up to one decimal, exactly, for non-negative counts.

    Integer arithmetic avoids the binary rounding of doubles, so the value agrees with
    any engine that follows the same rule."""
    num, den = col(num).cast("long"), col(den).cast("long")
    scaled = num * 2000 + den
    step = den * 2
    tenths = (scaled - F.pmod(scaled, step)) / step
    return F.when(den > 0, (tenths / F.lit(10.0)).cast("double"))


def pct(num, den) -> Column:
    """100 * num / den as an unrounded double; null when den is 0."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


# All characters that Unicode calls white space.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def py_strip(c) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip`` does."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def try_cast(c, data_type: str) -> Column:
    """Cast that yields null instead of failing on malformed input."""
    return col(c).try_cast(data_type)
