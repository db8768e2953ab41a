"""Read and write catalog tables identified as ``catalog.schema.table``."""

from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerscope.functions.text import quoted
from ledgerscope.scale.scratch import new_scratch_path
from ledgerscope.schemas import TABLES
from ledgerscope.sources.dataset import table_path


def table_identifier(table_name: str) -> str:
    """Quote each part of a multipart table name, unless it already contains backticks."""
    return (
        table_name
        if "`" in table_name
        else ".".join(quoted(part) for part in table_name.split("."))
    )


def scan_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a full catalog table, regardless of its storage format."""
    return spark.table(table_identifier(table_name))


def sql_extract(
    spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized query. ``args`` are bound to ``:name`` markers, never interpolated."""
    return spark.sql(sql, args=dict(args or {}))


def save_table(
    df: DataFrame, table_name: str, table_format: str | None = None
) -> DataFrame:
    """Overwrite a table with ``df`` and return the saved table.

    ``table_format`` can be any format available on the cluster, such as ``delta`` or ``iceberg``.
    If omitted, the session's default format is used.
    """
    df.write.saveAsTable(
        table_identifier(table_name), format=table_format, mode="overwrite"
    )
    return scan_table(df.sparkSession, table_name)


def temporary_schema(spark: SparkSession) -> str:
    """Create a schema whose files are deleted on application exit. Returns its qualified name."""
    schema_name = f"spark_catalog.ledgerscope_{uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema_name} LOCATION {{path}}",
        path=new_scratch_path(spark, "schema"),
    )
    return schema_name


def register_table(
    spark: SparkSession, data_dir: str, table_name: str, schema_name: str
) -> str:
    """Register a dataset table as an external table and return its qualified name."""
    qualified_name = f"{schema_name}.{table_name}"
    spark.catalog.createTable(
        table_identifier(qualified_name),
        path=table_path(data_dir, table_name),
        source="parquet",
        schema=StructType.fromDDL(TABLES[table_name]),
    )
    return qualified_name
