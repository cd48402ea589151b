"""Column expressions shared by the jobs: ids, calendars, amounts and text tests.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
RATE = "decimal(12,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- identifiers -----------------------------------------------------------------

def prefixed(prefix: str | Column, value: str | Column) -> Column:
    """``prefix || value``; NULL when the value is NULL (ids stay unique across corps)."""
    return F.concat(col(prefix), col(value))


def prefixed_non_blank(prefix: str | Column, value: str | Column) -> Column:
    """As :func:`prefixed`, but a blank value also gives NULL."""
    v = col(value)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("string")).otherwise(F.concat(col(prefix), v))


def null_if_text_none(value: str | Column) -> Column:
    """The texts ``None`` and ``nan`` that exports write for missing values become NULL."""
    v = col(value)
    return F.when(v.isin("None", "nan"), F.lit(None).cast("string")).otherwise(v)


def capitals(value: str | Column) -> Column:
    """The capital letters of a name, in order ('Birch Hollow Farms' -> 'BHF')."""
    return F.regexp_replace(col(value), r"[^A-Z]", "")


# --- calendars ---------------------------------------------------------------------

def fiscal_year(d: str | Column) -> Column:
    """Fiscal year: November and December belong to the next calendar year."""
    return F.year(F.add_months(col(d), 2)).cast("int")


def month_name(d: str | Column) -> Column:
    """Full English month name (``November``)."""
    return F.date_format(col(d), "MMMM")


def week_monday(d: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", col(d)).cast("date")


def pay_period_name(cycle: str | Column, pp: str | Column) -> Column:
    """``<last two digits of cycle>-PP<two-digit period>``, e.g. ``24-PP03``."""
    return F.concat(
        F.substring(col(cycle).cast("string"), -2, 2), F.lit("-PP"),
        F.lpad(col(pp).cast("string"), 2, "0"),
    )


def utc_instant(text: str | Column) -> Column:
    """An ISO timestamp with offset read as an instant (sessions run in UTC)."""
    return F.try_to_timestamp(col(text))


def local_wall_clock(text: str | Column) -> Column:
    """The wall-clock time written in an ISO timestamp, its offset ignored; '' is NULL."""
    t = col(text)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.substring(t, 1, 19).try_cast("timestamp_ntz"))


# --- rules as expressions ----------------------------------------------------------

def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | float | None) -> str:
    """A value as an SQL literal (strings quoted and escaped)."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_map(mapping: Mapping[str, str | int]) -> str:
    return "map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items()) + ")"


def remap_sql(value_sql: str, mapping: Mapping[str, str]) -> str:
    """SQL text of an exact single-pass replacement of ``value_sql`` by ``mapping``."""
    if not mapping:
        return value_sql
    return f"coalesce(try_element_at({sql_map(mapping)}, {value_sql}), {value_sql})"


def remap(value: str, mapping: Mapping[str, str]) -> Column:
    """Exact single-pass replacement of column ``value``; unmapped values pass through.

    Rule lookups are generated as one SQL expression (a literal map), so a rule set of
    any size costs one expression, no join and no shuffle.
    """
    return F.expr(remap_sql(sql_name(value), mapping))


def strip_blanks_sql(value_sql: str) -> str:
    """SQL text trimming leading and trailing white space of any kind."""
    return f"regexp_replace({value_sql}, '^\\\\s+|\\\\s+$', '')"


def first_match(cases: Iterable[tuple[Column, Column | str]], default: Column | str | None) -> Column:
    """Ordered ``CASE``: the first condition that holds gives the value."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def contains_ci(text: str | Column, needle: str) -> Column:
    """Case-insensitive substring test; NULL text gives false."""
    return F.coalesce(F.lower(col(text)).contains(needle.lower()), F.lit(False))
