"""Readers for datasets: directories with one ``NAME.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators.runs import latest_rows, select_result_table
from ledgerscope.schemas import TABLES
from ledgerscope.sources.files import escape_glob


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def read_results(spark: SparkSession, data_dir: str, logical_name: str) -> DataFrame:
    """Read a logical ledger result table across all runs."""
    return select_result_table(read_table(spark, data_dir, "result_rows"), logical_name)


def read_latest(spark: SparkSession, data_dir: str, logical_name: str) -> DataFrame:
    """Read a logical ledger result table, filtered to the latest result of each analysis."""
    runs_df = read_table(spark, data_dir, "analysis_runs")
    return latest_rows(read_results(spark, data_dir, logical_name), runs_df)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream. Each micro-batch takes all pending files unless limited."""
    reader = spark.readStream.schema(TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single file path but accepts a glob that matches one.
    return reader.parquet(table_path(escape_glob(str(data_dir)), f"{{{table_name}}}"))
