"""Reusable column expressions (rounding, safe ratios, raw-text parsing, file names)."""

from mobiflux.functions.expressions import (
    ALIAS_SEPARATOR,
    base_name,
    day_of,
    epoch_micros_ntz,
    file_date,
    is_present,
    is_read_member,
    long_sum,
    month_of,
    parse_day,
    parse_float,
    parse_slot,
    ratio,
    rounded_sum,
    split_aliases,
    week_start,
)

__all__ = [
    "ALIAS_SEPARATOR",
    "base_name",
    "day_of",
    "epoch_micros_ntz",
    "file_date",
    "is_present",
    "is_read_member",
    "long_sum",
    "month_of",
    "parse_day",
    "parse_float",
    "parse_slot",
    "ratio",
    "rounded_sum",
    "split_aliases",
    "week_start",
]
