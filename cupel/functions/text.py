"""String and key functions. "Space" always means U+0020: tabs and non-breaking spaces are treated as data."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, right, rtrim, trim, upper, when
from pyspark.sql.types import DataType

from cupel.settings import ID_WIDTH


def is_blank(text: Column) -> Column:
    """Return true if a string is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def match_key(text: Column | str) -> Column:
    """Normalise a string key for comparison, ignoring case and trailing spaces. Leading spaces are significant."""
    return upper(rtrim(text))


def key_suffix(key: Column, width: int = ID_WIDTH) -> Column:
    """Return the last ``width`` characters of an external id, without trimming. Shorter ids are unchanged."""
    return right(key, lit(width))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and space padding. Return null for other input or on overflow."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))
