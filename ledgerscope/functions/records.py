"""Strict parsing of CSV records and JSON objects stored in a string column.

Spark's built-in parsers tolerate malformed input, such as an unclosed quote or trailing text.
Malformed ledger records must be rejected instead, so these functions return null for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    length,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerscope.functions.dates import parse_date
from ledgerscope.functions.money import parse_money, parse_scientific_money
from ledgerscope.functions.text import is_full_match, parse_integer, quoted
from ledgerscope.schemas import MONEY_TYPE

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a quoted or unquoted field. Possessive quantifiers prevent stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Group 1 captures everything up to the next number outside a string, and group 2 that number.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TEXT_PARSERS = {"bigint": parse_integer, "date": parse_date, MONEY_TYPE: parse_money}


def parse_text(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type`` without trimming or rounding, returning null if invalid."""
    parser = _TEXT_PARSERS.get(data_type)
    return parser(text) if parser else text.try_cast(data_type)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, returning null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    is_well_formed = is_full_match(
        record, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
    )
    return when(is_well_formed, transform(fields, unquote))


def csv_headers(header_line: Column) -> Column:
    """Split a header like ``csv_fields``, allowing a byte order mark before the opening quote."""
    return csv_fields(
        regexp_replace(header_line, rf'\A{_BYTE_ORDER_MARK}"', f'"{_BYTE_ORDER_MARK}')
    )


def json_object(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON object."""
    # The parser ignores content after the first value. To detect it, wrap the text in an array
    # with its own checksum as a sentinel it cannot contain, and require that as the second element.
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum, lit("]"))
    elements = try_parse_json(wrapped).try_cast("array<variant>")
    is_single_value = get(elements, 1).try_cast("bigint") == checksum
    return get(elements, when(is_single_value & text.rlike(r"\A\s*\{"), 0))


def json_members(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` as a struct of variants, or null unless the text is exactly one JSON object.

    Also returns null if a requested key is duplicated. Other keys are ignored regardless of value.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(f',{{"{keys[0]}":'), checksum, lit("}]"))
    schema = f"array<struct<{', '.join(f'{quoted(key)} variant' for key in keys)}>>"
    present_keys = F.filter(json_object_keys(text), lambda key: key.isin(list(keys)))

    def extract_single_object(objects: Column) -> Column:
        is_single_object = get(objects, 1)[keys[0]].try_cast("bigint") == checksum
        return when(is_single_object, get(objects, 0))

    members = transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_single_object
    )[0]
    return when(size(present_keys) == size(array_distinct(present_keys)), members)


def json_number_text(text: Column, key: str) -> Column:
    """Extract the raw text of the numeric literal at ``key`` in a JSON object."""
    with_quoted_numbers = regexp_replace(text, _NEXT_JSON_NUMBER_PATTERN, '$1"$2"')
    return get_json_object(with_quoted_numbers, f"$['{key}']")


def json_member(parent: Column, key: str) -> Column:
    """Return the variant at ``key``, or null if the key is absent."""
    return try_variant_get(parent, f'$["{key}"]', "variant")


def json_keys(value: Column) -> Column:
    """Return the keys of a variant, or null if it is not an object."""
    return map_keys(value.try_cast("map<string,variant>"))


def json_value(value: Column, data_type: str, raw_text: Column | None = None) -> Column:
    """Convert a variant to bigint, money, date or string, returning null on a JSON type mismatch.

    Variants store numbers in scientific notation as doubles, so those amounts are parsed from
    ``raw_text`` to preserve precision.
    """
    variant_type = schema_of_variant(value)
    if data_type == "bigint":
        return when(variant_type == "BIGINT", value.try_cast("bigint"))
    if data_type == MONEY_TYPE:
        scientific_amount = (
            None if raw_text is None else parse_scientific_money(raw_text)
        )
        return when(variant_type == "DOUBLE", scientific_amount).otherwise(
            parse_money(to_json(value))
        )
    return when(
        variant_type == "STRING", parse_text(value.try_cast("string"), data_type)
    )
