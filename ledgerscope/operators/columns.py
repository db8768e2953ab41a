"""Map input columns to the schema a job expects and cast them to their target types."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, nullif, struct, when

from ledgerscope.errors import ColumnMappingError
from ledgerscope.functions.dates import parse_date
from ledgerscope.functions.records import parse_text
from ledgerscope.functions.text import NOT_ASCII_ALPHANUMERIC, quoted
from ledgerscope.schemas import MONEY_TYPE

# A cast from these types rounds instead of failing.
_FRACTIONAL_TYPES = ("float", "double", "decimal")


def normalize_header(header: str) -> str:
    """Normalize a header to lowercase ASCII letters and digits for matching."""
    return re.sub(NOT_ASCII_ALPHANUMERIC, "", header).lower()


@dataclass(frozen=True)
class Field:
    """A field in a source schema. The input must have a column for each required field."""

    name: str
    data_type: str = "string"
    required: bool = True
    aliases: tuple[str, ...] = ()

    @property
    def header_keys(self) -> list[str]:
        """The normalized headers that match this field."""
        return [normalize_header(name) for name in (self.name, *self.aliases)]


SourceType = Sequence[Field]

# Schema of a ledger file uploaded by a client.
LEDGER_FILE: SourceType = (
    Field("rowid", "bigint"),
    Field("transaction_id", "bigint", aliases=("txid",)),
    Field("effective_date", "date"),
    Field("company_code", required=False),
    Field("account_id"),
    Field("debit", MONEY_TYPE),
    Field("credit", MONEY_TYPE),
    Field("memo", required=False),
)

# Schema of ledger lines that include their analysis and source IDs.
GENERAL_LEDGER: SourceType = (
    Field("analysis_id"),
    Field("source_id"),
    Field("loaded_at", "timestamp_ntz", required=False),
    *LEDGER_FILE,
    Field("posted_at", "timestamp_ntz", required=False),
    Field("account_name", required=False),
    Field("journal", required=False),
    Field("entered_by", required=False),
    Field("reverses_id", "bigint", required=False),
)

# The date stays a string because entries with invalid dates are still scored.
VENDOR_SUBLEDGER: SourceType = (
    Field("entry_id", "bigint"),
    Field("analysis_id"),
    Field("vendor_id"),
    Field("date", aliases=("entry_date",)),
    Field("amount", MONEY_TYPE),
    Field("description", required=False),
)


def match_headers(
    headers: Sequence[str],
    schema: SourceType,
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map fields to headers, ignoring case and separators. ``overrides`` sets exact matches."""
    overrides = overrides or {}
    mapping = {}
    for field in schema:
        if field.name in overrides:
            matches = [name for name in headers if name == overrides[field.name]]
        else:
            matches = [
                name for name in headers if normalize_header(name) in field.header_keys
            ]
        if len(matches) > 1:
            raise ColumnMappingError(
                f"Several columns could be {field.name}: {matches}"
            )
        if matches:
            mapping[field.name] = matches[0]
        elif field.required or field.name in overrides:
            raise ColumnMappingError(
                f"No column for {field.name} among {list(headers)}"
            )
    return mapping


def map_columns(
    df: DataFrame, schema: SourceType, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast the columns that match the schema, and pass the others through.

    Missing optional fields are null. Values that cannot be cast without rounding also become
    null, and their fields are listed in ``unreadable_fields`` so that no amount changes
    silently. Existing ``unreadable_fields`` entries are preserved when rows are mapped again.
    """
    mapping = match_headers(df.columns, schema, overrides)
    dtypes = dict(df.dtypes)
    mapped_cols = []
    cast_errors = [name for name in df.columns if name == "unreadable_fields"]
    for field in schema:
        header = mapping.get(field.name)
        value = F.col(quoted(header)) if header else lit(None).cast(field.data_type)
        if header and dtypes[header] != field.data_type:
            raw = value
            value = _cast_value(value, dtypes[header], field.data_type)
            cast_errors.append(
                when(value.isNull() & (raw.cast("string") != ""), field.name)
            )
        mapped_cols.append(value.alias(field.name))
    used_names = {*mapping, *mapping.values(), "unreadable_fields"}
    passthrough_cols = [quoted(name) for name in df.columns if name not in used_names]
    unreadable_fields = nullif(concat_ws(",", *cast_errors), lit(""))
    return df.select(
        *mapped_cols, *passthrough_cols, unreadable_fields.alias("unreadable_fields")
    )


def coerce_date(df: DataFrame, *columns: str, data_type: str = "date") -> DataFrame:
    """Parse year-month-day strings as dates. Invalid values become null; no rows are dropped.

    Set ``data_type`` to ``timestamp_ntz`` for tables that store dates as midnight timestamps.
    """
    dtypes = dict(df.dtypes)
    date_cols = {
        name: _cast_value(F.col(quoted(name)), dtypes[name], "date") for name in columns
    }
    return df.withColumns(
        {name: col.cast(data_type) for name, col in date_cols.items()}
    )


def find_date_columns(df: DataFrame, substring: str = "_date") -> list[str]:
    """Return the column names containing ``substring`` (case-sensitive). Raise if none match."""
    names = [name for name in df.columns if substring in name]
    if not names:
        raise ColumnMappingError(f"No column name contains {substring!r}: {df.columns}")
    return names


def coerce_date_columns(df: DataFrame, substring: str = "_date") -> DataFrame:
    """Apply ``coerce_date`` to every column whose name contains ``substring``."""
    return coerce_date(df, *find_date_columns(df, substring))


def count_date_coercion_losses(
    df: DataFrame, by: str, substring: str = "_date"
) -> DataFrame:
    """Count the values ``coerce_date_columns`` would parse or nullify, per group and column."""
    unpivoted_df = df.unpivot(by, find_date_columns(df, substring), "field", "text")
    parsed_df = unpivoted_df.withColumn("day", parse_date(F.col("text")))
    invalid_text = when(F.col("day").isNull() & (F.col("text") != ""), F.col("text"))
    counts_df = parsed_df.groupBy(by, "field", invalid_text.alias("lost_text")).agg(
        count("*").alias("values"),
        count("day").alias("parsed"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
    )
    is_invalid = F.col("lost_text").isNotNull()
    unparsed_count = F.col("values") - F.col("parsed")
    frequency_sort_key = when(is_invalid, struct(-F.col("values"), "lost_text"))
    return counts_df.groupBy(by, "field").agg(
        F.sum("parsed").alias("parsed"),
        F.sum(when(is_invalid, 0).otherwise(unparsed_count)).alias("missing"),
        F.sum(when(is_invalid, unparsed_count).otherwise(0)).alias("lost"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        F.min(frequency_sort_key)["lost_text"].alias("commonest_lost"),
    )


def flag_columns(
    df: DataFrame,
    filter_only: Collection[str] = (),
    keyword_search: Collection[str] = (),
) -> DataFrame:
    """Set metadata flags on filter-only (not exported by default) and searchable text columns."""
    for name in {*filter_only, *keyword_search}:
        flags = {
            "filter_only": name in filter_only,
            "keyword_search": name in keyword_search,
        }
        df = df.withMetadata(name, {**df.schema[name].metadata, **flags})
    return df


def _cast_value(value: Column, from_type: str, to_type: str) -> Column:
    if from_type == "string":
        return parse_text(value, to_type)
    converted = value.try_cast(to_type)
    if from_type.startswith(_FRACTIONAL_TYPES):
        return when(converted.try_cast(from_type) == value, converted)
    return converted
