"""Column expressions shared by the loaders, roll-ups and transition matrices.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alias lists in the crosswalk are separated by a literal pipe; split takes a regex.
ALIAS_SEPARATOR = r"\|"

# Raw time layouts written by the data provider: 'yyyy-MM-dd HH:mm' for slots and
# 'yyyy-MM-dd' for days; both are checked by pattern before casting.

# Accepted numeric text: plain decimals and exponent form, with an optional sign.
_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_SLOT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_aliases(c: str | Column) -> Column:
    """Split a pipe-separated alias list; pieces are kept untrimmed, empty ones too."""
    return F.split(col(c), ALIAS_SEPARATOR, -1)


def rounded_sum(c: str | Column) -> Column:
    """SUM then cast to INTEGER with half-to-even rounding, as the warehouse stores totals.

    The rounding happens once, after summing; the sum skips NULLs and is NULL for
    an all-NULL group.
    """
    return F.bround(F.sum(col(c).cast("double")), 0).cast("int")


def long_sum(c: str | Column) -> Column:
    """SUM of integer measures kept as BIGINT (NULL for an all-NULL group)."""
    return F.sum(col(c).cast("long"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Fractional division that yields NULL for a NULL operand or a zero divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def is_present(c: str | Column) -> Column:
    """True when a raw text field holds something (neither NULL nor '')."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def parse_float(c: str | Column, field: str) -> Column:
    """Raw decimal text to FLOAT: '' and NULL become NULL, anything else non-numeric fails."""
    c = col(c)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("float"))
        .when(
            c.rlike(_NUMBER_PATTERN),
            c.cast("float"),
        )
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a number in {field}: '"), c, F.lit("'"))).cast("float")
        )
    )


def parse_slot(c: str | Column, field: str = "date_time") -> Column:
    """'yyyy-MM-dd HH:mm' wall-clock text to TIMESTAMP_NTZ; malformed text fails.

    The result has no zone, so the session time zone cannot shift it.
    """
    c = col(c)
    # The pattern admits only 'yyyy-MM-dd HH:mm', which a plain cast parses without a formatter.
    return F.when(c.rlike(_SLOT_PATTERN), c.cast("timestamp_ntz")).otherwise(
        F.raise_error(F.concat(F.lit(f"bad time in {field}: '"), F.coalesce(c, F.lit("NULL")), F.lit("'"))).cast(
            "timestamp_ntz"
        )
    )


def parse_day(c: str | Column, field: str) -> Column:
    """'yyyy-MM-dd' text to the TIMESTAMP_NTZ of its midnight; malformed text fails."""
    c = col(c)
    return F.when(c.rlike(_DAY_PATTERN), c.cast("date").cast("timestamp_ntz")).otherwise(
        F.raise_error(F.concat(F.lit(f"bad date in {field}: '"), F.coalesce(c, F.lit("NULL")), F.lit("'"))).cast(
            "timestamp_ntz"
        )
    )


def day_of(c: str | Column) -> Column:
    """Calendar date of a zone-less timestamp (no session time zone involved)."""
    return col(c).cast("date")


def month_of(c: str | Column) -> Column:
    """First day of the calendar month of a date or zone-less timestamp."""
    return F.trunc(col(c).cast("date"), "month")


def week_start(day: str | Column) -> Column:
    """Monday on or before a date."""
    d = col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def base_name(path: str | Column) -> Column:
    return F.substring_index(col(path), "/", -1)


def is_read_member(path: str | Column, member: str | Column) -> Column:
    """Which delivered files the loader reads.

    A loose file is read when it is a ``.csv``; inside a ``.zip`` archive only
    top-level members ending in ``.csv`` that are not hidden are read.
    """
    p, m = col(path), col(member)
    member_ok = m.endswith(".csv") & ~m.contains("/") & ~m.startswith(".") & p.endswith(".zip")
    return F.when(m.isNull(), p.endswith(".csv")).otherwise(member_ok)


def file_date(path: str | Column, member: str | Column) -> Column:
    """Midnight of the date named by the last '_' token of a file's base name.

    For archive members the member name is used, never the archive name.
    """
    name = F.coalesce(base_name(member), base_name(path))
    token = F.substring_index(F.regexp_replace(name, r"\.csv$", ""), "_", -1)
    return parse_day(token, "file name date")


def epoch_micros_ntz(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, reading it as UTC."""
    t = col(ts)
    return (
        F.unix_date(t.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.second(t).cast("long") * F.lit(1_000_000))
    )
