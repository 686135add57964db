"""Column expressions shared by the report stages.

Source systems compare text ignoring trailing spaces and, for codes, case.
Spark compares exactly, so codes are normalised with ``upper(rtrim(..))`` and
IDs with ``rtrim(..)`` before any comparison.  All helpers return Columns and
stay inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A code compared ignoring case and trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def sid(c: str | Column) -> Column:
    """A student ID compared ignoring trailing spaces."""
    return F.rtrim(_col(c))


def is_blank(c: str | Column) -> Column:
    """Empty or only spaces; NULL stays NULL, so it is neither blank nor not."""
    return F.trim(_col(c)) == F.lit("")


def is_nonblank(c: str | Column) -> Column:
    """At least one non-space character; NULL stays NULL."""
    return F.trim(_col(c)) != F.lit("")


def slot(array_col: str | Column, position: int) -> Column:
    """Element at a 0-based position of a list, NULL when the list is shorter."""
    return F.get(_col(array_col), position)


def int_or_zero(c: str | Column) -> Column:
    """Text to int where a blank value counts as 0 and other text is cast."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(0)).otherwise(F.trim(c).cast("int"))


def year_of(c: str | Column) -> Column:
    """Integer year from the first four characters of a date or term."""
    return F.substring(_col(c), 1, 4).cast("int")


def case_classify(rules: Iterable[tuple[Column, object]], default=None) -> Column:
    """Ordered rules: the first true condition wins; ``default`` otherwise."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if out is None:
        return F.lit(default)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(default))
    return out


def decode_labels(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Code to label; codes missing from ``mapping`` (and NULL) give NULL."""
    c = _col(c)
    return case_classify([(c == k, v) for k, v in mapping.items()])
