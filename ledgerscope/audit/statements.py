"""Accounting statements built from ledger lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    lit,
    signum,
    size,
    try_divide,
    when,
)

from ledgerscope.functions.money import net_amount, coalesce_zero, total
from ledgerscope.operators.accounts import map_accounts, with_engagement_id
from ledgerscope.operators.ledger import ACCOUNT_KEY, distinct_lines
from ledgerscope.operators.periods import list_periods
from ledgerscope.scale.graphs import ancestor_lists
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.ordered import running_totals
from ledgerscope.scale.parallel import run_concurrently
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import TOTAL


def trial_balance(ledger: DataFrame, analyses: DataFrame) -> DataFrame:
    """Compute the opening balance, movements and closing balance per account and period."""
    effective_date = col("effective_date")
    periods = list_periods(analyses)
    lines = lookup(
        _get_valid_postings(ledger),
        periods,
        "analysis_id",
        "inner",
        effective_date <= col("end_date"),
    )
    in_period = effective_date >= col("start_date")
    debit, credit = (total(when(in_period, col(side))) for side in ("debit", "credit"))
    closing_balance = total(net_amount())
    return lines.groupBy(
        "analysis_id", "period_no", "account_id", "start_date", "end_date"
    ).agg(
        (closing_balance - debit + credit).alias("opening_balance"),
        debit.alias("total_debit"),
        credit.alias("total_credit"),
        closing_balance.alias("closing_balance"),
    )


def financial_statement_variance(
    ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Compare net movement per company and category between the current and prior periods.

    These are the first and second periods listed for the analysis, respectively.
    """
    periods = list_periods(analyses.filter(size("periods") >= 2)).filter(
        col("period_no") <= 2
    )
    in_period = col("effective_date").between(col("start_date"), col("end_date"))
    period_lines = lookup(ledger, periods, "analysis_id", "inner", in_period)
    lines = distinct_lines(
        period_lines, *ACCOUNT_KEY, "company_code", "period_no", "debit", "credit"
    )
    current, prior = (total(when(col("period_no") == n, net_amount())) for n in (1, 2))
    return (
        map_accounts(lines, analyses, chart)
        .groupBy("analysis_id", "company_code", "category")
        .agg(
            current.alias("current_amount"),
            prior.alias("prior_amount"),
            (current - prior).alias("change_amount"),
            try_divide((current - prior).cast("double"), F.abs(prior)).alias(
                "change_ratio"
            ),
        )
    )


def running_account_balances(ledger: DataFrame) -> DataFrame:
    """Compute the running account balance after each line, ordered by date and then rowid.

    ``sign_flip`` flags lines that change the balance from positive to negative or vice versa.
    """
    lines = _get_valid_postings(ledger).select(
        "rowid", *ACCOUNT_KEY, "effective_date", net_amount().alias("net")
    )
    balances = running_totals(
        lines, ACCOUNT_KEY, ["effective_date", "rowid"], {"balance": "net"}
    )
    balance = col("balance")
    previous_balance = col("balance") - col("net")
    return balances.select(
        "rowid",
        *ACCOUNT_KEY,
        "effective_date",
        col("net").cast(TOTAL).alias("net_amount"),
        balance.cast(TOTAL).alias("balance"),
        (signum(previous_balance) * signum(balance) < 0).alias("sign_flip"),
    )


def account_tree_rollup(
    ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Roll up totals for each chart account over itself and all of its descendants.

    Lines are pre-aggregated per account before the hierarchy join, so only totals fan out.
    If the hierarchy has a cycle, each account in it includes every member of the cycle once.
    """
    lines = distinct_lines(ledger, *ACCOUNT_KEY, "debit", "credit")
    by_account = lines.groupBy(*ACCOUNT_KEY).agg(
        *_build_movement_aggregates(lit(1), "debit", "credit")
    )
    nodes = chart.withColumnsRenamed(
        {"account_id": "node", "parent_account_id": "parent"}
    )
    totals, ancestors = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(by_account),
        lambda: ancestor_lists(nodes, "engagement_id"),
    )
    closure_table = ancestors.select(
        "engagement_id",
        col("node").alias("account_id"),
        array_contains("ancestors", col("node")).alias("on_cycle"),
        explode(array_union("ancestors", array("node"))).alias("heading"),
    )
    analysis_engagements = with_engagement_id(
        totals.select("analysis_id").distinct(), analyses, "inner"
    )
    closure_table = lookup(
        join_back(closure_table, analysis_engagements, "engagement_id", "inner"),
        totals,
        ACCOUNT_KEY,
    )
    is_rollup_account = col("account_id") == col("heading")
    rolled_up = closure_table.groupBy("analysis_id", "heading").agg(
        count("*").alias("covered_accounts"),
        bool_or(is_rollup_account & col("on_cycle")).alias("in_cycle"),
        *_build_movement_aggregates(col("line_count"), "total_debit", "total_credit"),
    )
    return rolled_up.withColumnRenamed("heading", "account_id")


def _get_valid_postings(ledger: DataFrame) -> DataFrame:
    """Return deduplicated lines with a non-null account and effective date."""
    valid_lines = ledger.filter(isnotnull("account_id") & isnotnull("effective_date"))
    return distinct_lines(
        valid_lines, *ACCOUNT_KEY, "effective_date", "debit", "credit"
    )


def _build_movement_aggregates(
    line_count: Column, debit_col: str, credit_col: str
) -> list[Column]:
    return [
        coalesce_zero(F.sum(line_count)).alias("line_count"),
        total(debit_col).alias("total_debit"),
        total(credit_col).alias("total_credit"),
    ]
