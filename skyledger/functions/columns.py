"""Scalar column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the lookup files use for a missing value.
MISSING_TEXT = "\\N"

# Far-future bound written into the validity interval of an open version.
OPEN_END = "9999-12-31 00:00:00"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(col_(c))


def flag(c: str | Column) -> Column:
    """0.0 is false, any other number true, NULL stays NULL."""
    return col_(c).cast("boolean")


def hour_of(hhmm: str | Column) -> Column:
    """Hour of a clock time written ``hhmm``; integer division, so 2400 gives 24."""
    return (col_(hhmm) / 100).cast("int")


def clock_timestamp(day: str | Column, hhmm: str | Column) -> Column:
    """The UTC instant of a date at a clock time ``hhmm``; 2400 is midnight of the next day."""
    minutes = (col_(hhmm) / 100).cast("int") * 60 + col_(hhmm) % 100
    return F.timestamp_seconds(F.unix_date(col_(day)).cast("long") * 86400 + minutes.cast("long") * 60)


def utc_text(ts: str | Column) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def open_end() -> Column:
    """9999-12-31 00:00:00 UTC as a timestamp."""
    return F.make_timestamp(F.lit(9999), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_midnight(day: str | Column) -> Column:
    """The instant at which a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(col_(day)).cast("long") * 86400)


def surrogate_key(code: str | Column, valid_from: str | Column) -> Column:
    """Lower-case hex MD5 of ``code-yyyy-MM-dd HH:mm:ss`` (valid_from in UTC)."""
    return F.md5(F.concat(col_(code), F.lit("-"), utc_text(valid_from)))


def is_present(c: str | Column) -> Column:
    """Neither NULL nor the lookup files' missing marker."""
    return col_(c).isNotNull() & (col_(c) != F.lit(MISSING_TEXT))


def period_text(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` with a zero-padded month."""
    return F.format_string("%04d-%02d", col_(year), col_(month))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def payload_kind(content: str | Column) -> Column:
    """Classify a file by its bytes: 'zip', 'html' or 'data'.

    'zip' when the first two bytes are ``PK``; else 'html' when the first 200
    bytes, read as ISO-8859-1, contain ``<!DOCTYPE`` (exact case) or ``<html``
    in any case; else 'data'.
    """
    c = col_(content)
    head = F.decode(F.substring(c, 1, 200), "ISO-8859-1")
    return (
        F.when(F.substring(c, 1, 2) == F.lit(b"PK"), "zip")
        .when(head.contains("<!DOCTYPE") | F.lower(head).contains("<html"), "html")
        .otherwise("data")
    )


# Characters that are not allowed in a table column name; each becomes '_'.
UNSAFE_NAME_CHARACTERS = " ,;{}()=\n\t"


def sanitize_name(name: str | Column) -> Column:
    """Replace each unsafe character of a column name with '_'."""
    return F.translate(col_(name), UNSAFE_NAME_CHARACTERS, "_" * len(UNSAFE_NAME_CHARACTERS))


def sanitize_name_py(name: str) -> str:
    """The same rule for a Python string, used when renaming DataFrame columns."""
    return name.translate({ord(ch): "_" for ch in UNSAFE_NAME_CHARACTERS})
