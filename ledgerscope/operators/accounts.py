"""Map ledger accounts to statement categories using each engagement's chart of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, length, lit, struct, when

from ledgerscope.functions.money import line_amount, total
from ledgerscope.operators.ledger import ACCOUNT_KEY, distinct_lines
from ledgerscope.scale.joins import lookup

CHART_KEY = ("engagement_id", "account_id")


def with_engagement_id(
    df: DataFrame, analyses: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``engagement_id`` of each row's analysis."""
    return lookup(
        df, analyses.select("analysis_id", "engagement_id"), "analysis_id", how
    )


def map_accounts(df: DataFrame, analyses: DataFrame, chart: DataFrame) -> DataFrame:
    """Join each row to its engagement's chart of accounts on an exact ``account_id`` match.

    Adds ``chart_name``, ``parent_account_id``, ``category``, ``in_chart`` and ``verified``.
    An entry without a category does not count as verified.
    """
    entries = chart.withColumnRenamed("account_name", "chart_name").withColumns(
        {
            "in_chart": lit(True),
            "verified": col("verified") & col("category").isNotNull(),
        }
    )
    mapped = lookup(with_engagement_id(df, analyses), entries, CHART_KEY)
    return mapped.fillna(False, ["in_chart", "verified"])


def used_accounts(ledger: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return the distinct accounts with ledger postings in each engagement."""
    accounts = ledger.filter(col("account_id").isNotNull()).select(*ACCOUNT_KEY)
    return with_engagement_id(accounts, analyses, "inner").select(*CHART_KEY).distinct()


def count_lines_by_account(ledger: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return the same accounts as ``used_accounts``, with a ``line_count`` for each."""
    lines = distinct_lines(ledger.filter(col("account_id").isNotNull()), *ACCOUNT_KEY)
    by_account = with_engagement_id(lines, analyses, "inner").groupBy(*CHART_KEY)
    return by_account.agg(count("*").alias("line_count"))


def suggest_accounts(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Suggest each account's category by longest prefix match against categorised chart codes.

    ``origin`` is CHART for an exact match, SUGGESTED for a shorter prefix and NONE for no match.
    Only an exact match can already be ``verified``. Account ids are truncated to each code length
    in their chart, which turns the prefix search into an equi-join.
    """
    codes = chart.filter(col("category").isNotNull()).select(
        "engagement_id", col("account_id").alias("code"), "category", "verified"
    )
    code_lengths = codes.select(
        "engagement_id", length("code").alias("length")
    ).distinct()
    is_valid_length = col("length") <= length("account_id")
    prefixes = lookup(
        accounts, code_lengths, "engagement_id", condition=is_valid_length
    ).withColumn("code", left("account_id", "length"))
    candidate = when(
        col("category").isNotNull(), struct("length", "code", "category", "verified")
    )
    longest_matches = (
        lookup(prefixes, codes, ["engagement_id", "code"])
        .groupBy(*accounts.columns)
        .agg(F.max(candidate).alias("best"))
    )
    is_exact = col("best.code") == col("account_id")
    return longest_matches.select(
        *accounts.columns,
        col("best.code").alias("matched_account_id"),
        "best.category",
        when(is_exact, "CHART")
        .when(~is_exact, "SUGGESTED")
        .otherwise("NONE")
        .alias("origin"),
        coalesce(is_exact & col("best.verified"), lit(False)).alias("verified"),
    )


def verify_accounts(
    mappings: DataFrame, approved: DataFrame | None = None
) -> DataFrame:
    """Mark categorised mappings as verified, limiting new approvals to ``approved`` if given."""
    verified = col("category").isNotNull()
    if approved is None:
        return mappings.withColumn("verified", verified)
    approvals = approved.select(*CHART_KEY, lit(True).alias("approved")).distinct()
    verified &= coalesce("approved", "verified", lit(False))
    return (
        lookup(mappings, approvals, CHART_KEY)
        .withColumn("verified", verified)
        .drop("approved")
    )


def unverified_accounts(
    ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Return the unverified accounts that block an analysis, with the reason and gross amount."""
    mapped = map_accounts(ledger.filter(col("account_id").isNotNull()), analyses, chart)
    reason = (
        when(~col("in_chart"), "NOT_IN_CHART")
        .when(col("category").isNull(), "NO_CATEGORY")
        .otherwise("NOT_VERIFIED")
    )
    unverified = mapped.filter(~col("verified")).withColumn("reason", reason)
    lines = distinct_lines(
        unverified, *ACCOUNT_KEY, "reason", "debit", "credit", "loaded_at"
    )
    return lines.groupBy(*ACCOUNT_KEY, "reason").agg(
        count("*").alias("line_count"),
        total(line_amount()).alias("gross_amount"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
