"""Validate ledgers, subledgers and settings before scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledgerscope.functions.dates import parse_date
from ledgerscope.functions.money import net_amount, coalesce_zero
from ledgerscope.functions.text import is_blank, true_condition_names
from ledgerscope.operators.accounts import map_accounts, with_engagement_id
from ledgerscope.operators.ledger import ACCOUNT_KEY, REJECT_REASONS, TRANSACTION_KEY
from ledgerscope.operators.periods import assign_periods
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize

READY = "READY"


def validate_source(
    ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Count the failing lines per source and integrity check, including checks with no failures.

    Severity determines the effect of a failure: BLOCK stops the analysis, REJECT excludes the line
    and WARN is informational. Transaction balance is checked across all sources of an analysis.
    """
    fields = [
        "rowid",
        "analysis_id",
        "source_id",
        *REJECT_REASONS.values(),
        "debit",
        "credit",
    ]
    lines = materialize(ledger.groupBy(*fields).agg(count("*").alias("copies")))
    unbalanced = (
        lines.filter(col("transaction_id").isNotNull())
        .groupBy(*TRANSACTION_KEY)
        .agg((F.sum(net_amount()) != 0).alias("unbalanced"))
        .filter("unbalanced")
    )
    lines = join_back(lines, unbalanced, TRANSACTION_KEY)
    lines = assign_periods(map_accounts(lines, analyses, chart), analyses)

    is_unverified = col("account_id").isNotNull() & ~col("verified")
    is_outside_periods = col("effective_date").isNotNull() & (col("matches") == 0)
    checks = [
        ("UNVERIFIED_ACCOUNT", "BLOCK", count_if(is_unverified)),
        *[
            (name, "REJECT", count_if(isnull(field)))
            for name, field in REJECT_REASONS.items()
        ],
        ("REPEATED_ROW", "WARN", F.sum(col("copies") - 1)),
        ("UNBALANCED", "WARN", count("unbalanced")),
        ("OUTSIDE_PERIODS", "WARN", count_if(is_outside_periods)),
    ]
    findings = [
        struct(
            lit(name).alias("check_name"),
            lit(severity).alias("severity"),
            failure_count.alias("failures"),
        )
        for name, severity, failure_count in checks
    ]
    by_source = lines.groupBy("analysis_id", "source_id").agg(
        array(*findings).alias("findings")
    )
    return by_source.select("analysis_id", "source_id", inline("findings"))


def count_account_usage(lines: DataFrame) -> DataFrame:
    """Count the ``accepted`` and ``rejected`` lines per account, based on ``reject_reason``."""
    return lines.groupBy(*ACCOUNT_KEY).agg(
        count_if(isnull("reject_reason")).alias("accepted"),
        count("reject_reason").alias("rejected"),
    )


def preflight(usage: DataFrame, analyses: DataFrame, chart: DataFrame) -> DataFrame:
    """Determine which analyses can run, given the output of ``count_account_usage``.

    Returns one row per analysis. ``status`` is EMPTY if there are no accepted lines, BLOCKED if
    any accepted line has an unverified account, and READY otherwise.
    """
    known_analyses = analyses.select("analysis_id", lit(True).alias("listed"))
    counts = (
        map_accounts(usage, analyses, chart)
        .unionByName(known_analyses, allowMissingColumns=True)
        .groupBy("analysis_id")
        .agg(
            F.sum("accepted").alias("accepted_lines"),
            F.sum("rejected").alias("rejected_lines"),
            count_if((col("accepted") > 0) & ~col("verified")).alias(
                "unverified_accounts"
            ),
            bool_or("listed").alias("listed"),
        )
    )
    status = (
        when(col("accepted_lines") == 0, "EMPTY")
        .when(col("unverified_accounts") > 0, "BLOCKED")
        .otherwise(READY)
    )
    summary = counts.filter("listed").drop("listed").fillna(0)
    return summary.select("analysis_id", status.alias("status"), *summary.columns[1:])


def validate_subledger(entries: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return the vendor entries that fail validation, with the failed checks in ``problems``.

    Checks for duplicates, a missing vendor or amount, an invalid or out-of-period date and an
    unknown analysis.
    """
    fields = ["entry_id", "analysis_id", "entry_date", "vendor_id", "amount"]
    deduplicated = entries.groupBy(*fields).agg(count("*").alias("copies"))
    parsed = deduplicated.withColumn("day", parse_date(col("entry_date")))
    is_known_analysis = col("engagement_id").isNotNull()
    checks = {
        "BAD_DATE": isnull("day"),
        "NO_AMOUNT": isnull("amount"),
        "NO_VENDOR": is_blank(col("vendor_id")),
        "OUTSIDE_PERIODS": is_known_analysis
        & col("day").isNotNull()
        & (col("matches") == 0),
        "REPEATED": col("copies") > 1,
        "UNKNOWN_ANALYSIS": ~is_known_analysis,
    }
    return (
        assign_periods(with_engagement_id(parsed, analyses), analyses, "day")
        .filter(greatest(*checks.values()))
        .select(*fields[:3], "copies", true_condition_names(checks).alias("problems"))
    )


def check_exactly_one(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return parent keys that do not have exactly one child. ``problem`` is NONE or SEVERAL."""
    child_counts = children.groupBy(key).agg(count("*").alias("matches"))
    return (
        parents.select(key)
        .distinct()
        .join(child_counts, key, "left")
        .withColumn("matches", coalesce_zero("matches"))
        .filter(col("matches") != 1)
        .withColumn("problem", when(col("matches") == 0, "NONE").otherwise("SEVERAL"))
    )


def find_analysis_count_violations(
    engagements: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Return the engagements that do not have exactly one analysis."""
    return _find_cardinality_violations(
        "ONE_ANALYSIS", engagements, analyses, "engagement_id"
    )


def find_source_type_count_violations(analyses: DataFrame) -> DataFrame:
    """Return the analyses that do not have exactly one source type."""
    source_types = analyses.select("analysis_id", explode("source_types"))
    return _find_cardinality_violations(
        "ONE_SOURCE_TYPE", analyses, source_types, "analysis_id"
    )


def find_setup_violations(
    engagements: DataFrame, analyses: DataFrame, requests: DataFrame, users: DataFrame
) -> DataFrame:
    """Return every engagement, analysis and routing email that a scheduled job would reject."""
    emails = requests.select(explode("assignees.email").alias("email")).dropna()
    return (
        find_analysis_count_violations(engagements, analyses)
        .unionByName(find_source_type_count_violations(analyses))
        .unionByName(_find_cardinality_violations("ONE_USER", emails, users, "email"))
    )


def _find_cardinality_violations(
    rule_name: str, parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    return check_exactly_one(parents, children, key).select(
        lit(rule_name).alias("rule_name"),
        col(key).alias("subject"),
        "matches",
        "problem",
    )
