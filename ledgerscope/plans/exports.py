"""Export ledgers and results as CSV."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from ledgerscope.errors import ValidationError
from ledgerscope.functions.money import total
from ledgerscope.functions.text import byte_length
from ledgerscope.operators.entities import parse_links
from ledgerscope.operators.ledger import ROWID_BUCKET, repartition_lines
from ledgerscope.operators.saved_queries import parse_saved_filters, within_limits
from ledgerscope.scale.joins import lookup, cache_lookup_table
from ledgerscope.scale.parallel import run_concurrently, materialize_all
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import estimate_partition_count
from ledgerscope.schemas import RESULT_ID
from ledgerscope.sources.catalog import sql_extract
from ledgerscope.sources.csv_files import (
    current_export,
    new_export,
    read_csv,
    write_csv_files,
    write_csv_headers,
    write_csv_single,
)
from ledgerscope.stores.workspace import Workspace

UPLOAD_FILE_NAME = "upload.csv.gz"
LEDGER_EXTRACT_SQL = "SELECT * FROM IDENTIFIER(:table) WHERE transaction_id < :bound"

# Saved queries always export the id columns. An optional field is exported if it is listed in
# export_fields, or if export_fields is null.
_ROW_ID_COLUMNS = ("request_id", "rowid", "txid")
_OPTIONAL_FIELDS = ("risk", "effective_date", "company_code")


def ledger_extract_to_gzip_csv(
    spark: SparkSession, sql: str, args: Mapping[str, Any], output_folder: str
) -> DataFrame:
    """Publish an SQL extract as the one file ``upload.csv.gz``, and return its rows as read back.

    ``args`` holds the values of the SQL's markers, such as the table and transaction bound of
    ``LEDGER_EXTRACT``.
    """
    df = sql_extract(spark, sql, args)
    return read_csv(
        spark, write_csv_single(df, output_folder, UPLOAD_FILE_NAME), df.schema
    )


def export_ledger_csv_folders(ledger: DataFrame, output_path: str) -> DataFrame:
    """Export the full ledger as CSV partitioned by analysis, replacing the previous export.

    Returns control totals computed from the exported files. If they do not reconcile with the
    source table, the job fails and the previous export remains current.
    """
    spark = ledger.sparkSession
    num_partitions = estimate_partition_count(ledger)
    with new_export(spark, output_path) as staging_dir:
        write_csv_files(
            ledger.withColumn("analysis", F.col("analysis_id")), staging_dir, "analysis"
        )
        exported = read_csv(spark, staging_dir, ledger.schema, keep_empty_text=True)
        actual, expected = materialize_all(
            *[compute_control_totals(df, num_partitions) for df in (exported, ledger)]
        )
        mismatch = actual.exceptAll(expected).union(expected.exceptAll(actual)).first()
        if mismatch:
            raise ValidationError(
                f"The export differs from the ledger for {mismatch.analysis_id}"
            )
    return actual


def compute_control_totals(
    ledger: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute per-analysis counts and sums for detecting lost rows or altered values in a copy.

    Rows sharing a rowid are duplicates, so pre-aggregating by line also gives the distinct line
    count. The other distinct counts then run on one row per account and company. If
    ``num_partitions`` is omitted, the rows are counted first to estimate it.
    """
    keys = ["analysis_id", "account_id", "company_code"]
    metrics = {
        "row_count": lit(1),
        "debit": F.col("debit"),
        "credit": F.col("credit"),
        "null_memos": isnull("memo").cast("int"),
        "empty_memos": F.col("memo").eqNullSafe("").cast("int"),
        "memo_bytes": byte_length(F.col("memo")),
    }
    metrics_df = ledger.select(
        *keys, "rowid", *[col.alias(name) for name, col in metrics.items()]
    )
    repartitioned = repartition_lines(
        metrics_df, num_partitions or estimate_partition_count(ledger), "analysis_id"
    )
    line_totals = repartitioned.groupBy(*keys, ROWID_BUCKET, "rowid").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    group_totals = line_totals.groupBy(*keys).agg(
        count("rowid").alias("lines"), *[F.sum(name).alias(name) for name in metrics]
    )
    return group_totals.groupBy("analysis_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("lines").alias("distinct_lines"),
        total("debit").alias("total_debit"),
        total("credit").alias("total_credit"),
        count_distinct("account_id").alias("accounts"),
        count_distinct("company_code").alias("company_codes"),
        *[
            F.sum(name).alias(name)
            for name in ("null_memos", "empty_memos", "memo_bytes")
        ],
    )


def export_saved_queries(
    workspace: Workspace, requests: DataFrame, result_rows: DataFrame, output_path: str
) -> DataFrame:
    """Apply each request's saved filter and export the matching rows to a CSV folder per request.

    Requests with the same fields are written together, as ``FIELDS/request_id=ID``. A request
    with no matches gets a header-only file. Rejected requests are skipped, with the reason in the
    ``export_requests`` report. Returns the rows read back, with null for fields not exported.
    """
    spark = workspace.spark
    join_keys = [RESULT_ID, "logical_name"]
    optional = lit(list(_OPTIONAL_FIELDS))
    queries = materialize(
        parse_saved_filters(parse_links(requests)).select(
            "request_id",
            RESULT_ID,
            F.col("export_table").alias("logical_name"),
            array_intersect(optional, coalesce("export_fields", optional)).alias(
                "fields"
            ),
            "limits",
            "valid_filter",
        )
    )
    matched = lookup(
        result_rows, queries.filter("valid_filter"), join_keys, "inner", within_limits()
    )
    matched, outcomes = run_concurrently(
        spark,
        lambda: materialize(
            matched.select("fields", *_ROW_ID_COLUMNS, *_OPTIONAL_FIELDS)
        ),
        lambda: workspace.report(
            "export_requests", _get_request_outcomes(queries, result_rows)
        ),
    )
    accepted = lookup(
        queries, outcomes.filter(F.col("outcome") == "EXPORTED"), "request_id", "semi"
    )
    unmatched = cache_lookup_table(
        accepted.join(matched.select("request_id").distinct(), "request_id", "anti")
    )
    empty_df = matched.drop("fields").limit(0)

    def get_layout_path(folder: str, fields: list[str]) -> str:
        return f"{folder}/{'-'.join([*_ROW_ID_COLUMNS[1:], *fields])}"

    def write_layout(folder: str, fields: list[str]) -> None:
        in_layout = F.col("fields") == lit(fields).cast("array<string>")
        df = matched.filter(in_layout).select(*_ROW_ID_COLUMNS, *fields)
        path = get_layout_path(folder, fields)
        write_csv_files(df, path, folder_per="request_id")
        write_csv_headers(
            unmatched.filter(in_layout).select("request_id"), df.columns[1:], path
        )

    def read_layout(fields: list[str]) -> DataFrame:
        path = get_layout_path(current_export(spark, output_path), fields)
        schema = empty_df.select(*_ROW_ID_COLUMNS, *fields).schema
        return read_csv(spark, path, schema, keep_empty_text=True).to(empty_df.schema)

    # Safe to collect: three optional fields give at most eight column layouts.
    layouts = [row.fields for row in accepted.select("fields").distinct().collect()]
    with new_export(spark, output_path) as staging_dir:
        run_concurrently(
            spark, *[partial(write_layout, staging_dir, fields) for fields in layouts]
        )
    return reduce(DataFrame.union, map(read_layout, layouts), empty_df)


def _get_request_outcomes(queries: DataFrame, result_rows: DataFrame) -> DataFrame:
    result_tables = result_rows.select(RESULT_ID, "logical_name").distinct()
    table_names = result_tables.groupBy(RESULT_ID).agg(
        collect_set("logical_name").alias("names")
    )
    outcome = (
        when(~F.col("valid_filter"), "INVALID_FILTER")
        .when(isnull("names"), "UNKNOWN_RESULT")
        .when(array_contains("names", F.col("logical_name")), "EXPORTED")
        .otherwise("UNKNOWN_TABLE")
    )
    return queries.join(table_names, RESULT_ID, "left").select(
        "request_id", RESULT_ID, "logical_name", outcome.alias("outcome")
    )
