"""Risk distribution reports. Inputs are result rows from ``latest_rows`` unless noted otherwise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from ledgerscope.functions.money import (
    integer_divide,
    line_amount,
    coalesce_zero,
    total,
)
from ledgerscope.functions.risk import HIGH_RISK, MAX_RISK, risk_band, risk_percent
from ledgerscope.operators.accounts import map_accounts
from ledgerscope.operators.ledger import (
    LINE_KEY,
    LINE_KEY_ROWID_FIRST,
    distinct_lines,
    with_line_details,
)
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.ordered import running_totals, top_per_key
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import RESULT_ID


def risk_overview(transactions: DataFrame) -> DataFrame:
    """Count transactions per risk band by month, with subtotals per company and analysis."""
    band = risk_band(col("risk"))
    counts = {
        "transactions": count("*"),
        "low_risk": count_if(band == "LOW"),
        "medium_risk": count_if(band == "MEDIUM"),
        "high_risk": count_if(band == "HIGH"),
        "unscored": count_if(band.isNull()),
    }
    summary = _with_subtotals(
        transactions.withColumn("month_start", trunc("effective_date", "month")),
        {
            "MONTH": ["company_code", "month_start"],
            "COMPANY": ["company_code"],
            "ANALYSIS": [],
        },
        {**counts, "risk": F.sum("risk")},
    )
    mean_risk = try_divide("risk", col("transactions") - col("unscored"))
    return summary.withColumn("mean_risk_percent", mean_risk / 100).drop("risk")


def risk_by_category_and_preparer(
    lines: DataFrame, ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Summarize line risk by account category and preparer, with subtotals and analysis totals."""
    detail_cols = ["account_id", "entered_by", "debit", "credit"]
    enriched_lines = with_line_details(
        lines.filter(isnotnull("risk")), ledger, detail_cols, "inner"
    )
    is_high_risk = col("risk") >= HIGH_RISK
    summary = _with_subtotals(
        map_accounts(enriched_lines, analyses, chart),
        {
            "BOTH": ["category", "entered_by"],
            "CATEGORY": ["category"],
            "PREPARER": ["entered_by"],
            "TOTAL": [],
        },
        {
            "line_count": count("*"),
            "high_risk_lines": count_if(is_high_risk),
            "high_risk_amount": total(when(is_high_risk, line_amount())),
            "risk": F.sum("risk"),
        },
    )
    return summary.withColumn("mean_risk", col("risk") / col("line_count")).drop("risk")


def top_risk_lines(lines: DataFrame, ledger: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each company's highest-risk lines, with ledger details where the line still exists."""
    company_key = ["analysis_id", "company_code"]
    scored = lines.filter(isnotnull("risk")).select(
        *company_key, "rowid", "txid", "risk"
    )
    top_lines = materialize(
        top_per_key(scored, company_key, [desc("risk"), "rowid"], top_n, "risk_rank")
    )
    detail_cols = ["account_id", "debit", "credit", "entered_by", "memo"]
    line_details = distinct_lines(
        lookup(ledger, top_lines, LINE_KEY, "semi"), "analysis_id", *detail_cols
    )
    percent = risk_percent(col("risk")).alias("risk_percent")
    return top_lines.join(line_details, LINE_KEY_ROWID_FIRST, "left").select(
        *company_key, "risk_rank", "rowid", "txid", percent, *detail_cols
    )


def risk_floor_sweep(lines: DataFrame, ledger: DataFrame, step: int = 500) -> DataFrame:
    """Compute the line count, transaction count and amount at or above each risk threshold.

    Lines and transactions are first bucketed by the highest threshold they meet, so only the small
    set of per-bucket aggregates is exploded across the thresholds.
    """
    risk_bucket = integer_divide(least("risk", lit(MAX_RISK)), step) * step
    lines = lines.withColumn("reached", when(col("risk") >= 0, risk_bucket))
    line_totals = (
        with_line_details(lines, ledger, ["debit", "credit"])
        .groupBy("analysis_id", "reached")
        .agg(count("*").alias("lines"), total(line_amount()).alias("amount"))
    )
    transaction_counts = (
        lines.groupBy("analysis_id", "txid")
        .agg(F.max("reached").alias("reached"))
        .groupBy("analysis_id", "reached")
        .agg(count("*").alias("transactions"))
    )

    def mask_below_threshold(column: str) -> Column:
        return when(col("reached") >= col("risk_floor"), col(column))

    return (
        line_totals.unionByName(transaction_counts, allowMissingColumns=True)
        .withColumn("risk_floor", explode(sequence(lit(0), lit(MAX_RISK), lit(step))))
        .groupBy("analysis_id", "risk_floor")
        .agg(
            coalesce_zero(F.sum(mask_below_threshold("lines"))).alias("lines_kept"),
            coalesce_zero(F.sum(mask_below_threshold("transactions"))).alias(
                "transactions_kept"
            ),
            total(mask_below_threshold("amount")).alias("amount_kept"),
            (
                coalesce_zero(F.sum(mask_below_threshold("lines"))) / F.sum("lines")
            ).alias("share_kept"),
        )
    )


def compute_review_cutoffs(
    result_rows: DataFrame, top_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute the risk threshold that selects each top percentage of every stored result table.

    Risk has only 10001 possible values, so an exact histogram is as compact as a quantile sketch.
    """
    table_key = [RESULT_ID, "logical_name"]
    histogram = (
        result_rows.filter(isnotnull("risk")).groupBy(*table_key, "risk").count()
    )
    table_window = Window.partitionBy(*table_key)
    cumulative = histogram.withColumns(
        {
            "scored_rows": F.sum("count").over(table_window),
            "at_or_below": F.sum("count").over(table_window.orderBy("risk")),
        }
    ).withColumn("top_percent", explode(lit(list(top_percents))))
    rows_below = col("at_or_below") - col("count")
    target = col("scored_rows") * (100 - col("top_percent"))
    return cumulative.filter(
        (rows_below * 100 < target) & (target <= col("at_or_below") * 100)
    ).select(
        *table_key,
        "top_percent",
        "scored_rows",
        col("risk").alias("risk_floor"),
        (col("scored_rows") - rows_below).alias("rows_kept"),
    )


def customer_risk_ranking(
    entries: DataFrame, risk_threshold: int = HIGH_RISK
) -> DataFrame:
    """Rank each analysis's customers by their revenue at or above a risk threshold.

    Ties share a rank. ``cumulative_share`` is the fraction of that revenue from customers up to
    and including that rank. Only distinct amounts are sorted, since most customers tie at zero.
    """
    high_risk_amount = when(col("risk") >= risk_threshold, F.abs("amount"))
    customers = materialize(
        entries.filter(isnotnull("customer_id"))
        .groupBy("analysis_id", "customer_id")
        .agg(
            count("*").alias("entries"),
            total("amount").alias("net_amount"),
            total(high_risk_amount).alias("high_risk_amount"),
            F.max("risk").alias("max_risk"),
        )
    )
    amount_key = ["analysis_id", "high_risk_amount"]
    cumulative = running_totals(
        customers.groupBy(*amount_key).agg(
            count("*").alias("tied"), total("high_risk_amount").alias("held")
        ),
        ["analysis_id"],
        [desc("high_risk_amount")],
        {"customers_so_far": "tied", "held_so_far": "held"},
    )
    analysis_totals = customers.groupBy("analysis_id").agg(
        total("high_risk_amount").alias("whole")
    )
    ranks = join_back(cumulative, analysis_totals, "analysis_id", "inner").select(
        *amount_key,
        (col("customers_so_far") - col("tied") + 1).alias("risk_rank"),
        try_divide(col("held_so_far").cast("double"), "whole").alias(
            "cumulative_share"
        ),
    )
    return join_back(customers, ranks, amount_key, "inner")


def _with_subtotals(
    df: DataFrame, grains: Mapping[str, list[str]], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate additive measures per analysis at several named grains, the first being the finest.

    Rows are pre-aggregated at the finest grain, so the grouping sets expand only that summary.
    """
    finest_cols = next(iter(grains.values()))
    group_keys = ["analysis_id", *finest_cols]
    summary = df.groupBy(*group_keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    grouped_flags = array(*[grouping(column) == 0 for column in finest_cols])
    grain = coalesce(
        *[
            when(
                grouped_flags == lit([column in columns for column in finest_cols]),
                name,
            )
            for name, columns in grains.items()
        ]
    )
    grouping_sets = [["analysis_id", *columns] for columns in grains.values()]
    totals = summary.groupingSets(grouping_sets, *group_keys).agg(
        grain.alias("grain"), *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select("grain", *group_keys, *measures)
