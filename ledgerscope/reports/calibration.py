"""Evaluation of the rule-based score against review verdicts and an external scoring service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    when,
)

from ledgerscope.functions.risk import risk_band
from ledgerscope.operators.indicators import Indicator, get_ledger_indicators
from ledgerscope.operators.ledger import LINE_KEY, LINE_KEY_ROWID_FIRST
from ledgerscope.operators.scoring import score_lines
from ledgerscope.operators.tasks import with_line_risk
from ledgerscope.scale.joins import join_back, filter_by_values
from ledgerscope.schemas import CONFIRMED, DISMISSED, RESULT_ID


def indicator_verdict_rates(
    ledger: DataFrame, tasks: DataFrame, indicators: Sequence[Indicator] | None = None
) -> DataFrame:
    """Compute each indicator's confirmation rate over the reviewed lines that trigger it.

    Each line is counted once, as confirmed if any of its tasks was confirmed. ``lift`` divides
    that rate by the baseline rate over all reviewed lines, so an indicator with a lift of 1 or
    less does no better than the baseline.
    """
    active_indicators = get_ledger_indicators() if indicators is None else indicators
    verdicts = (
        tasks.filter(col("status").isin(CONFIRMED, DISMISSED))
        .groupBy("analysis_id", col("row_id").alias("rowid"))
        .agg(bool_or(col("status") == CONFIRMED).alias("confirmed"))
    )
    reviewed = join_back(
        score_lines(ledger, active_indicators), verdicts, LINE_KEY, "inner"
    )
    flags = reviewed.unpivot(
        "confirmed",
        [indicator.name for indicator in active_indicators],
        "indicator",
        "tripped",
    )
    label = col("confirmed").cast("int")
    confirmation_rate = avg(when(col("tripped"), label))
    return flags.groupBy("indicator").agg(
        count_if("tripped").alias("reviewed_lines"),
        count_if(col("tripped") & col("confirmed")).alias("confirmed_lines"),
        confirmation_rate.alias("confirmed_share"),
        try_divide(confirmation_rate, avg(label)).alias("lift"),
    )


def rule_and_service_agreement(
    ledger: DataFrame,
    service_lines: DataFrame,
    indicators: Sequence[Indicator] | None = None,
) -> DataFrame:
    """Cross-tabulate each analysis's lines by service risk band and rule-based risk band.

    ``share_of_service_band`` shows how each service band is distributed across the rule-based
    bands, which indicates the impact of migrating from one scorer to the other.
    """
    service_bands = service_lines.filter(isnotnull("risk")).select(
        *LINE_KEY, risk_band(col("risk")).alias("service_band")
    )
    covered_lines = filter_by_values(
        ledger, service_bands.select("analysis_id").distinct(), "analysis_id"
    )
    band_counts = (
        score_lines(covered_lines, indicators)
        .join(service_bands, LINE_KEY_ROWID_FIRST)
        .groupBy(
            "analysis_id", "service_band", risk_band(col("risk")).alias("rule_band")
        )
        .agg(count("*").alias("line_count"))
    )
    band_total = F.sum("line_count").over(
        Window.partitionBy("analysis_id", "service_band")
    )
    return band_counts.withColumn(
        "share_of_service_band", col("line_count") / band_total
    )


def backtest_scores_on_verdicts(
    ledger: DataFrame,
    tasks: DataFrame,
    service_lines: DataFrame,
    indicators: Sequence[Indicator] | None = None,
) -> DataFrame:
    """Compute ROC AUC per analysis for the RULES and SERVICE scorers, using verdicts as labels.

    A task is included if it has a verdict and both scorers scored its line. ``auc`` is the fraction
    of (confirmed, dismissed) task pairs in which the confirmed task scores higher, with ties
    counting as half. It is computed from task counts per risk score to avoid a pairwise join.
    """
    reviewed_tasks = tasks.filter(col("status").isin(CONFIRMED, DISMISSED))
    reviewed_tasks = reviewed_tasks.select("analysis_id", RESULT_ID, "row_id", "status")
    reviewed_tasks = with_line_risk(reviewed_tasks, service_lines)
    service_scores = reviewed_tasks.filter(isnotnull("risk")).select(
        "analysis_id",
        "status",
        col("row_id").alias("rowid"),
        col("risk").alias("SERVICE"),
    )
    rule_scores = score_lines(ledger, indicators).select(
        "rowid", col("risk").alias("RULES")
    )
    group_keys = ["analysis_id", "scorer"]
    histogram = (
        join_back(rule_scores, service_scores, "rowid", "inner")
        .unpivot(["analysis_id", "status"], ["RULES", "SERVICE"], "scorer", "risk")
        .groupBy(*group_keys, "risk")
        .agg(
            *[
                count_if(col("status") == status).alias(status)
                for status in (CONFIRMED, DISMISSED)
            ]
        )
    )
    cumulative_dismissed = F.sum(DISMISSED).over(
        Window.partitionBy(*group_keys).orderBy("risk")
    )
    histogram = histogram.withColumn(
        "in_order", col(CONFIRMED) * (cumulative_dismissed - col(DISMISSED) / 2)
    )
    confirmed = F.sum(CONFIRMED)
    dismissed = F.sum(DISMISSED)
    return histogram.groupBy(*group_keys).agg(
        confirmed.alias("confirmed"),
        dismissed.alias("dismissed"),
        try_divide(F.sum("in_order"), confirmed.cast("double") * dismissed).alias(
            "auc"
        ),
    )
