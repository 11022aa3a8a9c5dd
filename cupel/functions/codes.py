"""Map source system codes and spelling variants to standard warehouse labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    trim,
    try_element_at,
    upper,
    when,
)

from cupel.functions.text import is_blank

UNKNOWN = "N/A"


def code_of(raw: Column) -> Column:
    """Trim and uppercase a raw value for code lookups."""
    return upper(trim(raw))


def _lookup_label(raw: Column, labels: Mapping[str, str]) -> Column:
    lookup = create_map(
        *(lit(text) for code, label in labels.items() for text in (code.upper(), label))
    )
    return try_element_at(lookup, code_of(raw))


def decode_codes(
    raw: Column, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label. Unmapped codes and nulls become ``default``."""
    return coalesce(_lookup_label(raw, labels), lit(default))


def normalize_values(
    raw: Column,
    synonyms: Mapping[str, str],
    blank_label: str = UNKNOWN,
    trim_unmatched: bool = True,
) -> Column:
    """Map known synonyms to their standard value. Blanks become ``blank_label``; unmatched values are kept."""
    unmatched_value = trim(raw) if trim_unmatched else raw
    return when(is_blank(raw), blank_label).otherwise(
        coalesce(_lookup_label(raw, synonyms), unmatched_value)
    )


def prefer_source(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """Resolve an attribute from two source systems, using ``fallback`` only if ``primary`` is null or ``unknown``."""
    return when(primary != unknown, primary).otherwise(coalesce(fallback, lit(unknown)))
