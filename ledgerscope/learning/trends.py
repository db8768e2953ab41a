"""Forecast account activity by extrapolating each account's historical trend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from ledgerscope.functions.money import line_amount, coalesce_zero, total
from ledgerscope.operators.ledger import ACCOUNT_KEY, distinct_lines


def expected_account_activity(
    ledger: DataFrame, audited_year: int, prior_years: int = 2
) -> DataFrame:
    """Compare each account's monthly activity in the audited year with its prior linear trend.

    Months with no lines count as 0. All accounts are fitted on the same months, so the
    least-squares fit needs only two sums per account.
    """
    first_year = audited_year - prior_years
    train_months = 12 * prior_years
    effective_date = col("effective_date")
    in_date_range = effective_date.between(
        date(first_year, 1, 1), date(audited_year, 12, 31)
    )
    month_idx = (
        (year(effective_date) - first_year) * 12 + month(effective_date) - 1
    ).alias("month")
    period_lines = ledger.filter(in_date_range & isnotnull("account_id"))
    monthly_activity = (
        distinct_lines(period_lines, *ACCOUNT_KEY, month_idx, "debit", "credit")
        .groupBy(*ACCOUNT_KEY, "month")
        .agg(total(line_amount()).alias("activity"))
    )

    centred_month = col("month") - (train_months - 1) / 2
    month_sum_squares = train_months * (train_months**2 - 1) / 12
    prior_activity = when(col("month") < train_months, col("activity").cast("double"))
    trends = monthly_activity.groupBy(*ACCOUNT_KEY).agg(
        (F.sum(prior_activity) / train_months).alias("level"),
        (F.sum(prior_activity * centred_month) / month_sum_squares).alias("slope"),
        map_from_entries(collect_list(struct("month", "activity"))).alias("by_month"),
    )
    return (
        trends.filter(isnotnull("level"))
        .withColumn(
            "month", explode(sequence(lit(train_months), lit(train_months + 11)))
        )
        .select(
            *ACCOUNT_KEY,
            add_months(lit(date(first_year, 1, 1)), "month").alias("month_start"),
            coalesce_zero(try_element_at("by_month", "month")).alias("actual"),
            (col("level") + col("slope") * centred_month).alias("expected"),
        )
    )
