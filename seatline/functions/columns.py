"""Scalar column expressions used across operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id sent as text: optional sign and ASCII digits only, after trimming spaces.
_ASCII_INT = r"\A[+-]?[0-9]+\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without the white space around it: spaces, tabs, line breaks and form feeds."""
    return F.btrim(_c(c), F.lit(" \t\n\r\f\v"))


def ascii_int(c: Column | str) -> Column:
    """The integer a text id names, or null when it is not an ASCII integer within 64 bits.

    Spaces around the text are ignored; "01" and "1" name the same id; other
    digit scripts, decimals, letters, empty text and values beyond 64 bits are null.
    """
    t = F.trim(_c(c))
    return F.when(t.rlike(_ASCII_INT), t.try_cast("bigint"))


def decimal_text_key(c: Column | str) -> Column:
    """The integer whose plain decimal text equals ``c`` exactly (no padding, spaces or sign), else null.

    Holds name their booking by its id in decimal; a key compared as text must
    match exactly, so "007" or " 7" do not belong to booking 7.
    """
    col = _c(c)
    n = col.try_cast("bigint")
    return F.when(n.cast("string") == col, n)


def same_id(a: Column | str, b: Column | str) -> Column:
    """Whether two text ids name the same thing: compared as integers where both are, else as text."""
    x, y = ascii_int(a), ascii_int(b)
    return F.when(x.isNotNull() & y.isNotNull(), x == y).otherwise(_c(a) == _c(b))


def email_ok(c: Column | str) -> Column:
    """True when the address has an '@' with at least one character on each side."""
    return _c(c).rlike(r"(?s).@.")


def text_len(c: Column | str) -> Column:
    """Length in Unicode characters."""
    return F.char_length(_c(c))


def enum_or(c: Column | str, allowed: Iterable[str], fallback: str) -> Column:
    """The value when it is exactly one of ``allowed`` (case and spaces count), else ``fallback``."""
    col = _c(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        col.isin(list(allowed)), col
    ).otherwise(F.lit(fallback))


def ntz_as_utc(c: Column | str) -> Column:
    """A stored wall-clock timestamp read as UTC (the session time zone is UTC)."""
    return _c(c).cast("timestamp")


def utc_literal(value: dt.datetime) -> Column:
    """A stored wall-clock time (UTC) as a constant, whatever time zone this process runs in."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(_c(c))


def sorted_names(*flags: tuple[str, Column]) -> Column:
    """Sorted, distinct names of the rules whose condition is true (nulls count as false)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))
