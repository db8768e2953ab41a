"""String predicates, parsing and key normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    trim,
    when,
)

NOT_ASCII_ALPHANUMERIC = "[^A-Za-z0-9]"


def quoted(name: str) -> str:
    """Quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_non_alphanumeric(text: Column) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return regexp_replace(text, NOT_ASCII_ALPHANUMERIC, "")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def byte_length(text: Column) -> Column:
    """Return the UTF-8 byte length of the string, or 0 for null."""
    return coalesce(octet_length(text), lit(0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no surrounding characters, returning null for invalid input."""
    return when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint"))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as an array in ascending order."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*names))
