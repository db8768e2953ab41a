"""Read and write RFC 4180 CSV with lossless round trips.

Spark's defaults are unsuitable: they escape quotes with a backslash, trim whitespace, truncate
timestamps to milliseconds and split records at quoted line breaks. Nulls are written as empty
fields and empty strings as a pair of quotes.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from ledgerscope.errors import ColumnMappingError
from ledgerscope.functions.text import quoted
from ledgerscope.operators.columns import SourceType, map_columns
from ledgerscope.operators.filters import filter_query, select_fields
from ledgerscope.scale.sizing import session_setting, small_tasks
from ledgerscope.sources.commits import SUCCESS_MARKER, SUCCESS_MARKER_OPTION
from ledgerscope.sources.files import Folder, read_first_lines, escape_glob

# Named like a partition so that readers discover it without recursive file lookup.
CURRENT_EXPORT = "export=current"

# Multiline CSV files are not splittable, so cap the file size.
RECORDS_PER_FILE = 500_000

# Maximum open partition writers per task. Beyond this, a task falls back to a sort-based write.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", "64"

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = True,
    keep_empty_text: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read plain or compressed CSV from a file, a directory, or the current export at ``path``.

    Fails on malformed records and on headers that differ from the schema or between files.

    Args:
        infer_types: Whether to infer types when no schema is given, or read all columns as strings.
            Inference converts codes such as 0042 to numbers.
        keep_empty_text: Whether to read a quoted empty field as an empty string instead of null.
        multiline: Disable for files without quoted line breaks to make large files splittable.
    """
    reader = _csv_reader(spark, keep_empty_text).options(
        multiLine=multiline,
        inferSchema=infer_types,
        enforceSchema=False,
        mode="FAILFAST",
    )
    df = reader.csv(current_export(spark, path) or str(path), schema=schema)
    # Spark puts partition columns last, even when they are declared in the schema.
    return df.select(*map(quoted, schema.names)) if schema else df


def ingest_source(
    spark: SparkSession,
    path: str,
    source_type: SourceType,
    source_id: str | None = None,
    period_id: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files as strings, map and cast their columns, and add lineage columns.

    Each file is mapped using its own header. Records with the wrong number of fields do not fail
    the read: they are retained with their raw text in ``malformed_record``.
    """
    input_path = current_export(spark, path) or str(path)
    files = sorted(spark.read.text(input_path).inputFiles())
    paths_by_header = defaultdict(list)
    for file, header in zip(files, read_first_lines(spark, files), strict=True):
        if header is not None:
            paths_by_header[header].append(escape_glob(unquote(file)))
    if not paths_by_header:
        raise ColumnMappingError(f"No file with a header at {path}")
    tags = {"source_id": source_id, "period_id": period_id}
    lineage = {name: lit(value) for name, value in tags.items() if value is not None}
    lineage |= {name: col(f"_metadata.{name}") for name in ("file_name", "file_path")}

    def read_and_map(paths: list[str]) -> DataFrame:
        reader = _csv_reader(spark, keep_empty_text=True).options(
            multiLine=True,
            columnPruning=False,
            columnNameOfCorruptRecord="malformed_record",
        )
        columns = [*reader.csv(paths).columns, "malformed_record"]
        raw_df = reader.csv(
            paths, schema=StructType([StructField(c, StringType()) for c in columns])
        )
        return map_columns(raw_df.withColumns(lineage), source_type, overrides)

    dfs = map(
        read_and_map,
        paths_by_header.values() if len(paths_by_header) > 1 else [[input_path]],
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def write_csv(
    df: DataFrame, path: str, folder_per: str | None = None, gzip: bool = False
) -> str:
    """Write ``df`` as the current CSV export at ``path`` and return the export directory."""
    with new_export(df.sparkSession, path) as staging_dir:
        write_csv_files(df, staging_dir, folder_per, gzip)
    return current_export(df.sparkSession, path)


@contextmanager
def new_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and publish it as the current export on success.

    Readers never see a partial export. If the block raises, the previous export stays current.
    Otherwise it is archived under a hidden name. Other files under ``path`` are left untouched.
    """
    target = Folder(spark, path)
    with target.temporary("_staging") as staging:
        yield f"{staging.path}/files"
        staged_export = Folder(spark, f"{staging.path}/files")
        staged_export.touch(SUCCESS_MARKER)
        if target.exists(CURRENT_EXPORT):
            timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
            target.move_in(f"{target.path}/{CURRENT_EXPORT}", f"_replaced-{timestamp}")
        target.move_in(staged_export.path, CURRENT_EXPORT)


def write_csv_files(
    df: DataFrame, output_dir: str, folder_per: str | None = None, gzip: bool = False
) -> None:
    """Write plain or gzipped CSV files with headers to a directory that must not already exist.

    ``folder_per`` is the partition column, stored in directory names rather than in the files.
    There is no shuffle: each task writes a file for every partition value it holds.
    """
    writer = _csv_writer(df).options(header=True, maxRecordsPerFile=RECORDS_PER_FILE)
    if gzip:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer = writer.option(SUCCESS_MARKER_OPTION, False)
    if folder_per is None:
        writer.save(output_dir)
        return
    with small_tasks(df.sparkSession), session_setting(
        df.sparkSession, *_CONCURRENT_WRITERS_SETTING
    ):
        writer.save(output_dir, partitionBy=folder_per)


def write_csv_headers(
    keys_df: DataFrame, columns: Sequence[str], output_dir: str
) -> None:
    """Append a header-only file for each partition value in the single-column ``keys_df``."""
    headers_df = keys_df.select("*", *[lit(name).alias(name) for name in columns])
    writer = _csv_writer(headers_df).option(SUCCESS_MARKER_OPTION, False).mode("append")
    writer.save(output_dir, partitionBy=keys_df.columns)


def current_export(spark: SparkSession, path: str) -> str | None:
    """Return the current export directory under ``path``, if any."""
    folder = Folder(spark, path)
    return f"{folder.path}/{CURRENT_EXPORT}" if folder.glob(CURRENT_EXPORT) else None


def write_csv_single(
    df: DataFrame, output_dir: str, file_name: str, compression: str = "gzip"
) -> str:
    """Write a single CSV file with a header, overwriting any existing file, and return its path.

    Executors encode and compress their rows in parallel. The part files are then concatenated,
    natively if the file system supports it. Concatenated gzip members form a valid gzip file.
    """
    target = Folder(df.sparkSession, output_dir)
    with target.temporary("_staging") as staging:
        for part_dir, part_df, header in (("1", df.limit(0), True), ("2", df, False)):
            writer = _csv_writer(part_df).options(
                header=header, compression=compression
            )
            writer.save(f"{staging.path}/{part_dir}")
        return target.publish(
            staging.concatenate(staging.glob("*/part-*"), file_name), file_name
        )


def export_table(
    df: DataFrame,
    path: str,
    query: Mapping[str, Any] | None = None,
    fields: Sequence[str] | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Export the selected fields of the rows matching ``query`` to CSV and read them back."""
    export_df = select_fields(filter_query(df, query or {}), fields)
    export_dir = write_csv(export_df, path)
    return read_csv(
        df.sparkSession, export_dir, export_df.schema, keep_empty_text=keep_empty_text
    )


def _csv_reader(spark: SparkSession, keep_empty_text: bool) -> DataFrameReader:
    reader = spark.read.options(header=True, escape='"')
    # Spark reads empty strings as null unless nullValue is a sentinel absent from the data.
    return reader.option("nullValue", uuid4().hex) if keep_empty_text else reader


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(**_WRITE_OPTIONS)
