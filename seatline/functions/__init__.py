"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from seatline.functions.columns import (
    ascii_int,
    email_ok,
    enum_or,
    ntz_as_utc,
    sorted_names,
    text_len,
    utc_day,
)

__all__ = ["ascii_int", "email_ok", "enum_or", "ntz_as_utc", "sorted_names", "text_len", "utc_day"]
