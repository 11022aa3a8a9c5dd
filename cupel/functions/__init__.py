"""Column-level cleaning functions built from native Spark expressions."""

from cupel.functions.codes import (
    UNKNOWN,
    code_of,
    decode_codes,
    normalize_values,
    prefer_source,
)
from cupel.functions.dates import (
    completed_years,
    is_impossible_date,
    month_number,
    month_of,
    null_future_dates,
    parse_int_date,
    timestamp_literal,
)
from cupel.functions.numbers import (
    derive_unit_price,
    divide_whole,
    ratio,
    reconcile_amount,
    total,
)
from cupel.functions.text import is_blank, key_suffix, match_key, parse_integer

__all__ = [
    "UNKNOWN",
    "code_of",
    "completed_years",
    "decode_codes",
    "derive_unit_price",
    "divide_whole",
    "is_blank",
    "is_impossible_date",
    "key_suffix",
    "match_key",
    "month_number",
    "month_of",
    "normalize_values",
    "null_future_dates",
    "parse_int_date",
    "parse_integer",
    "prefer_source",
    "ratio",
    "reconcile_amount",
    "timestamp_literal",
    "total",
]
