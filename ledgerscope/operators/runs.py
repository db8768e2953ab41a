"""Select runs and their result rows, and summarize stored result tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
)

from ledgerscope.functions.text import quoted
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.ordered import top_per_key
from ledgerscope.schemas import COMPLETED, RESULT_ID


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, or the first overall if ``keys`` is empty."""
    if not keys:
        return rows.orderBy(*order_by).limit(1)
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each analysis, regardless of state."""
    return first_per_key(runs, ["analysis_id"], [desc("run_seq")])


def get_latest_completed_runs(runs: DataFrame) -> DataFrame:
    """Return the latest completed run for each analysis, ignoring newer incomplete runs."""
    return get_latest_runs(runs.filter(col("run_state") == COMPLETED))


def get_latest_run_per_result(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by result id, keeping the latest."""
    return first_per_key(runs, [RESULT_ID], [desc("run_seq")])


def select_result_table(result_rows: DataFrame, logical_name: str) -> DataFrame:
    """Select one logical table from a union of result tables."""
    return result_rows.filter(col("logical_name") == logical_name).drop("logical_name")


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, tagging each row with its table's ``logical_name``."""
    tagged_dfs = [
        df.select(lit(name).alias("logical_name"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def latest_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows of each analysis's latest completed run, with that run's ``analysis_id``."""
    latest_runs = get_latest_completed_runs(runs).select(RESULT_ID, "analysis_id")
    return lookup(rows.drop("analysis_id"), latest_runs, RESULT_ID, "inner")


def describe_tables(tables: Mapping[str, DataFrame], runs: DataFrame) -> DataFrame:
    """List each stored result table with its run, row count and risk range.

    ``tables`` maps a table type to a DataFrame that includes the result id and logical name.
    """
    tagged_dfs = [
        df.select(RESULT_ID, lit(name).alias("table_type"), "logical_name", "risk")
        for name, df in tables.items()
    ]
    group_keys = [RESULT_ID, "table_type", "logical_name"]
    table_stats = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            F.min("risk").alias("min_risk"),
            F.max("risk").alias("max_risk"),
        )
    )
    return lookup(table_stats, get_latest_run_per_result(runs), RESULT_ID).select(
        *group_keys, "analysis_id", "run_state", "row_count", "min_risk", "max_risk"
    )


def describe_columns(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List each column with its data type, metadata flags from ``flag_columns`` and null count."""
    fields = [field for field in rows.schema if field.name not in by]
    column_stats = [
        struct(
            lit(field.name).alias("field"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("filter_only", False)).alias("filter_only"),
            lit(field.metadata.get("keyword_search", False)).alias("keyword_search"),
            count("*").alias("row_count"),
            count_if(isnull(quoted(field.name))).alias("null_count"),
        )
        for position, field in enumerate(fields, 1)
    ]
    profile_df = rows.groupBy(*by).agg(array(*column_stats).alias("entries"))
    return profile_df.select(*by, inline("entries"))
