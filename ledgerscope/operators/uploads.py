"""Parse and validate uploaded ledger records, whose headers and data errors vary by file."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    is_variant_null,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    max_by,
    nullif,
    posexplode,
    struct,
    try_element_at,
    when,
)

from ledgerscope.functions.dates import parse_date
from ledgerscope.functions.money import coalesce_zero
from ledgerscope.functions.records import (
    csv_fields,
    csv_headers,
    json_members,
    json_number_text,
    json_value,
    parse_text,
)
from ledgerscope.functions.text import (
    byte_length,
    strip_non_alphanumeric,
    is_full_match,
    true_condition_names,
)
from ledgerscope.operators.columns import LEDGER_FILE, SourceType
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import MONEY_TYPE

OK = "OK"
FILE_KEY = ("source_id", "header_line")


def filter_by_format(uploads: DataFrame, file_format: str) -> DataFrame:
    """Return the uploaded records with the given file format."""
    return uploads.filter(col("file_format") == file_format)


def resolve_header_layouts(
    files: DataFrame, source_type: SourceType = LEDGER_FILE
) -> DataFrame:
    """Map each row's ``header_line`` to the fields of a source type.

    Adds ``fields`` (the field name for each header, or null if unmapped) and the derived columns
    ``missing_fields``, ``ambiguous_fields``, ``extra_headers`` and ``mappable``.
    """
    field_by_key = {
        key: field.name for field in source_type for key in field.header_keys
    }
    field_map = map_from_arrays(
        lit(list(field_by_key)), lit(list(field_by_key.values()))
    )

    def resolve_field(header: Column) -> Column:
        return try_element_at(field_map, lower(strip_non_alphanumeric(header)))

    def count_matches(name: str) -> Column:
        return F.size(F.filter("fields", lambda field: field == name))

    missing = {
        field.name: count_matches(field.name) == 0
        for field in source_type
        if field.required
    }
    ambiguous = {field.name: count_matches(field.name) > 1 for field in source_type}
    header_issues = {
        "missing_fields": true_condition_names(missing),
        "ambiguous_fields": true_condition_names(ambiguous),
        "extra_headers": F.filter(
            "headers", lambda header: resolve_field(header).isNull()
        ),
    }
    return (
        files.withColumn("headers", coalesce(csv_headers(col("header_line")), array()))
        .withColumn("fields", F.transform("headers", resolve_field))
        .withColumns(header_issues)
        .withColumn(
            "mappable", F.size("missing_fields") + F.size("ambiguous_fields") == 0
        )
        .drop("headers")
    )


def map_upload_columns(
    uploads: DataFrame, source_type: SourceType = LEDGER_FILE
) -> DataFrame:
    """Report the missing fields, ambiguous fields and extra headers of each uploaded CSV file."""
    with_header = filter_by_format(uploads, "csv").filter(
        col("header_line").isNotNull()
    )
    files = with_header.groupBy(*FILE_KEY).agg(
        count_distinct("record_id").alias("records")
    )
    return resolve_header_layouts(files, source_type).select(
        *FILE_KEY,
        "missing_fields",
        "ambiguous_fields",
        "extra_headers",
        "mappable",
        "records",
    )


def parse_csv_records(
    records: DataFrame, source_type: SourceType = LEDGER_FILE
) -> DataFrame:
    """Add a ``status`` and the typed fields to each distinct CSV record.

    The status is BAD_HEADER, MALFORMED, BAD_VALUE or OK, and the fields are null unless it is OK.
    """
    layouts = _apply_per_header(
        records, lambda headers: resolve_header_layouts(headers, source_type)
    )
    mappable = layouts.filter("mappable").select(
        "header_line", col("fields").alias("_fields")
    )
    tokenized = lookup(records.distinct(), mappable, "header_line").withColumn(
        "_values", csv_fields(col("record_text"))
    )

    def get_raw_value(name: str) -> Column:
        index = (array_position("_fields", name) - 1).cast("int")
        return nullif(get("_values", index), lit(""))

    raw_df = tokenized.withColumns(
        {field.name: get_raw_value(field.name) for field in source_type}
    )
    error_status = when(isnull("_fields"), "BAD_HEADER").when(
        ~F.size("_values").eqNullSafe(F.size("_fields")), "MALFORMED"
    )
    casts = {
        field.name: parse_text(col(field.name), field.data_type)
        for field in source_type
    }
    return _cast_and_validate(raw_df, records.columns, source_type, casts, error_status)


def parse_json_records(
    records: DataFrame, source_type: SourceType = LEDGER_FILE
) -> DataFrame:
    """Add a ``status`` and the typed fields to each JSON record, in batch or streaming mode.

    The status is MALFORMED, BAD_VALUE or OK, and the fields are null unless it is OK. Keys must
    match exactly, unknown keys are ignored, and quoted numbers are not coerced to numeric types.
    """

    def get_raw_value(name: str) -> Column:
        value = col("_object")[name]
        return when(~is_variant_null(value), value)

    text = col("record_text")
    types = {field.name: field.data_type for field in source_type}
    raw_df = records.withColumn("_object", json_members(text, list(types))).withColumns(
        {name: get_raw_value(name) for name in types}
    )
    error_status = when(isnull("_object"), "MALFORMED")
    casts = {
        name: json_value(col(name), data_type, json_number_text(text, name))
        for name, data_type in types.items()
    }
    return _cast_and_validate(raw_df, records.columns, source_type, casts, error_status)


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest data type that fits all values of each column of each uploaded CSV file.

    ``loses_zeros`` flags columns where an integer cast would drop leading zeros, as in 0042.
    """
    records = filter_by_format(uploads, "csv").select(
        "record_id", *FILE_KEY, "record_text"
    )
    header_names = csv_headers(col("header_line"))
    headers = _apply_per_header(
        records, lambda df: df.withColumn("headers", header_names)
    )
    tokenized = lookup(records.distinct(), headers, "header_line", "inner").withColumn(
        "values", csv_fields(col("record_text"))
    )
    cell = when(F.size("values") == F.size("headers"), get("values", col("index")))
    cells = tokenized.select(
        "*", posexplode("headers").alias("index", "column_name")
    ).select(
        *FILE_KEY,
        (col("index") + 1).alias("position"),
        "column_name",
        nullif(cell, lit("")).alias("value"),
    )
    value = col("value")
    all_integers = bool_and(is_full_match(value, "-?[0-9]{1,18}"))
    inferred_type = (
        when(count(value) == 0, "string")
        .when(all_integers, "bigint")
        .when(bool_and(is_full_match(value, r"-?[0-9]+(?:\.[0-9]+)?")), "double")
        .when(count(parse_date(value, padded=True)) == count(value), "date")
        .otherwise("string")
    )
    has_leading_zeros = bool_or(value.startswith("0") & (length(value) > 1))
    return cells.groupBy(*FILE_KEY, "position", "column_name").agg(
        inferred_type.alias("inferred_type"),
        count(value).alias("filled"),
        coalesce(all_integers & has_leading_zeros, lit(False)).alias("loses_zeros"),
    )


def list_engagement_files(uploads: DataFrame) -> DataFrame:
    """List each engagement's files by name, with total size across uploads and the latest upload."""
    group_keys = ["organization_name", "engagement_name", "file_name"]
    size = byte_length(col("record_text")).alias("bytes")
    records = uploads.select(
        "record_id", *group_keys, "source_id", "sent_at", size
    ).distinct()
    upload_stats = records.groupBy(*group_keys, "source_id").agg(
        count("*").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max(struct("sent_at", "record_id")).alias("last"),
    )
    return upload_stats.groupBy(*group_keys).agg(
        count("*").alias("uploads"),
        F.sum("records").alias("records"),
        F.sum("bytes").alias("text_bytes"),
        F.max("last.sent_at").alias("last_sent_at"),
        max_by("source_id", "last").alias("latest_source_id"),
        col("file_name").endswith(".csv.gz").alias("is_gzip_csv"),
    )


def _apply_per_header(
    records: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct header lines.

    The result is materialized to prevent predicate pushdown. Otherwise Spark would push filters
    on the derived columns below the distinct and evaluate them for every record.
    """
    return materialize(transform(records.select("header_line").distinct()))


def _cast_and_validate(
    df: DataFrame,
    passthrough_columns: list[str],
    source_type: SourceType,
    casts: Mapping[str, Column],
    error_status: Column,
) -> DataFrame:
    """Add a validation ``status`` and replace raw field values with typed values.

    Missing amounts default to 0. All other required fields must be non-null.
    """
    df = df.withColumns({f"_typed_{name}": value for name, value in casts.items()})
    has_bad_value, field_columns = lit(False), []
    for field in source_type:
        value = col(f"_typed_{field.name}")
        is_amount = field.data_type == MONEY_TYPE
        expects_value = col(field.name).isNotNull() | lit(
            field.required and not is_amount
        )
        has_bad_value |= expects_value & value.isNull()
        output_value = coalesce_zero(value) if is_amount else value
        field_columns.append(when(col("status") == OK, output_value).alias(field.name))
    status = error_status.when(has_bad_value, "BAD_VALUE").otherwise(OK)
    return df.withColumn("status", status).select(
        *passthrough_columns, "status", *field_columns
    )
