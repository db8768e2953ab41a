"""Operators for the financial periods of an analysis. Start and end dates are inclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    date_add,
    flatten,
    get,
    lit,
    make_date,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from ledgerscope.functions.money import coalesce_zero
from ledgerscope.scale.joins import lookup

DEFAULT_PERIOD_ID = "DEFAULT"


def periods_or_default() -> Column:
    """Return an analysis's periods, defaulting to the calendar year in which it was created."""
    year = F.year("created_at")
    calendar_year = struct(
        lit(DEFAULT_PERIOD_ID).alias("period_id"),
        make_date(year, lit(1), lit(1)).alias("start_date"),
        make_date(year, lit(12), lit(31)).alias("end_date"),
    )
    return when(size("periods") > 0, col("periods")).otherwise(array(calendar_year))


def list_periods(analyses: DataFrame) -> DataFrame:
    """Return one row per period with a valid date range. ``period_no`` 1 is the current period."""
    exploded_df = analyses.select("analysis_id", posexplode(periods_or_default()))
    return exploded_df.select(
        "analysis_id", (col("pos") + 1).alias("period_no"), "col.*"
    ).filter(col("start_date") <= col("end_date"))


def with_current_period(df: DataFrame, analyses: DataFrame) -> DataFrame:
    """Add the ``period_id`` of the current period for each row's analysis."""
    period_id = periods_or_default()[0]["period_id"].alias("period_id")
    return lookup(
        df.drop("period_id"), analyses.select("analysis_id", period_id), "analysis_id"
    )


def assign_periods(
    df: DataFrame, analyses: DataFrame, date_column: str = "effective_date"
) -> DataFrame:
    """Assign each row to the first period of its analysis that contains its date.

    Adds ``period_id``, ``period_end``, ``is_current`` and ``matches``, the number of periods
    containing the date: 0 indicates a gap and more than 1 an overlap. No rows are dropped or
    duplicated.
    """
    row_date = col(date_column)
    in_range = (row_date >= col("span_start")) & (row_date < col("span_stop"))
    joined_df = lookup(
        df, _build_disjoint_intervals(analyses), "analysis_id", condition=in_range
    )
    return joined_df.withColumns(
        {
            "is_current": coalesce("is_current", lit(False)),
            "matches": coalesce_zero("matches"),
        }
    ).drop("span_start", "span_stop")


def _build_disjoint_intervals(analyses: DataFrame) -> DataFrame:
    """Split each analysis's calendar into disjoint intervals at the period boundaries.

    All dates in an interval belong to the same periods. This resolves overlaps on the small side
    of the join, so each ledger line matches at most one row.
    """
    periods = col("periods")
    start = col("span_start")
    ranges = transform(
        periods, lambda p: array(p["start_date"], date_add(p["end_date"], 1))
    )
    boundaries = array_sort(array_distinct(array_compact(flatten(ranges))))
    matching_indices = transform(
        periods,
        lambda p, index: when(start.between(p["start_date"], p["end_date"]), index),
    )
    intervals = (
        analyses.select("analysis_id", periods_or_default().alias("periods"))
        .withColumn("cuts", boundaries)
        .select("*", posexplode("cuts").alias("cut", "span_start"))
        .withColumn("holding", array_compact(matching_indices))
    )
    first_match_index = get("holding", 0)
    return intervals.select(
        "analysis_id",
        "span_start",
        get("cuts", col("cut") + 1).alias("span_stop"),
        get(periods, first_match_index)["period_id"].alias("period_id"),
        get(periods, first_match_index)["end_date"].alias("period_end"),
        (first_match_index == 0).alias("is_current"),
        size("holding").alias("matches"),
    )
