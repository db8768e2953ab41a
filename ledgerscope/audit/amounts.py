"""Distribution profiling and outlier detection for ledger amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    try_multiply,
    when,
)

from ledgerscope.functions.money import (
    benford_per_10000,
    to_fraction,
    first_digit,
    from_cents,
    line_amount,
    to_cents,
)
from ledgerscope.operators.ledger import ACCOUNT_KEY, distinct_lines
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.ordered import exact_percentile
from ledgerscope.scale.scratch import materialize

PERCENTILES = (50, 90, 99)


def get_positive_amount_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return distinct lines with a positive amount, selecting the given columns and ``cents``."""
    with_cents = ledger.withColumn("cents", to_cents(line_amount()))
    return distinct_lines(with_cents.filter(col("cents") > 0), *columns, "cents")


def first_digit_profile(ledger: DataFrame) -> DataFrame:
    """Compare first-digit frequencies with Benford's law, returning nine rows per company.

    A digit is ``excessive`` when it is more than twice as common as the law predicts.
    """
    company_key = ["analysis_id", "company_code"]
    digits = get_positive_amount_lines(ledger, *company_key).withColumn(
        "digit", first_digit(col("cents"))
    )
    digit_counts = digits.groupBy(*company_key).agg(
        count("*").alias("lines"),
        array(*[count_if(col("digit") == digit) for digit in range(1, 10)]).alias(
            "counts"
        ),
    )
    per_digit = digit_counts.select(
        "*", posexplode("counts").alias("index", "line_count")
    )
    digit = col("index") + 1
    expected = benford_per_10000(digit)
    return per_digit.select(
        *company_key,
        digit.alias("digit"),
        "line_count",
        (col("line_count") / col("lines")).alias("observed_share"),
        (expected / 10000).alias("expected_share"),
        (col("line_count") * 10000 > 2 * expected * col("lines")).alias("excessive"),
    )


def robust_amount_outliers(
    ledger: DataFrame, mad_threshold: int = 20, min_lines: int = 10
) -> DataFrame:
    """Return lines more than ``mad_threshold`` MADs above their account's median amount.

    The median and median absolute deviation (MAD) are exact and, unlike a mean, robust to outliers.
    Accounts with fewer than ``min_lines`` lines or a zero MAD (mostly equal amounts) are excluded.
    """
    lines = materialize(
        get_positive_amount_lines(ledger.filter(isnotnull("account_id")), *ACCOUNT_KEY)
    )
    medians = exact_percentile(lines, ACCOUNT_KEY, col("cents")).filter(
        col("size") >= min_lines
    )
    medians = medians.select(*ACCOUNT_KEY, col("percentile").alias("centre"))
    with_median = lookup(lines, medians, ACCOUNT_KEY, "inner")
    deviation = col("cents") - col("centre")
    mads = exact_percentile(with_median, ACCOUNT_KEY, F.abs(deviation)).filter(
        col("percentile") > 0
    )
    mads = mads.select(*ACCOUNT_KEY, col("percentile").alias("spread"))
    is_outlier = deviation > try_multiply("spread", lit(mad_threshold))
    return lookup(with_median, mads, ACCOUNT_KEY, "inner", is_outlier).select(
        "rowid",
        *ACCOUNT_KEY,
        from_cents(col("cents")).alias("amount"),
        from_cents(col("centre")).alias("median_amount"),
        from_cents(col("spread")).alias("median_deviation"),
    )


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute the ``PERCENTILES`` and maximum of each account's line amounts.

    Despite the name, the results are exact because they are computed from histograms. A quantile
    sketch would cast amounts to floating point, losing precision on the largest values.
    """
    cents = to_cents(line_amount()).alias("cents")
    lines = materialize(
        distinct_lines(ledger.filter(isnotnull("account_id")), *ACCOUNT_KEY, cents)
    )
    aliases = {**{percent: f"p{percent}" for percent in PERCENTILES}, 100: "max_amount"}
    exploded = lines.withColumn("percent", explode(lit(list(aliases))))
    quantiles = exact_percentile(
        exploded, [*ACCOUNT_KEY, "percent"], col("cents"), col("percent")
    )
    agg_exprs = [
        from_cents(F.max(when(col("percent") == percent, col("percentile")))).alias(
            name
        )
        for percent, name in aliases.items()
    ]
    return quantiles.groupBy(*ACCOUNT_KEY).agg(
        F.max("size").alias("line_count"), *agg_exprs
    )


def frequent_amounts(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the amounts that recur on at least ``min_share`` of a ledger's lines.

    ``estimated_lines`` is an exact count. Deduplicating the lines already requires a shuffle, so a
    sketch would save little.
    """
    counts = (
        get_positive_amount_lines(ledger, "analysis_id")
        .groupBy("analysis_id", "cents")
        .count()
    )
    # Most amounts occur once and only affect the total, so collapse them into one row per ledger.
    recurring_cents = when(col("count") > 1, col("cents")).alias("cents")
    collapsed = counts.groupBy("analysis_id", recurring_cents).agg(
        F.sum("count").alias("lines")
    )
    counts = materialize(collapsed)
    totals = counts.groupBy("analysis_id").agg(F.sum("lines").alias("total_lines"))
    threshold = to_fraction(min_share)
    return (
        join_back(counts.filter(isnotnull("cents")), totals, "analysis_id", "inner")
        .filter(
            col("lines") * threshold.denominator
            >= col("total_lines") * threshold.numerator
        )
        .select(
            "analysis_id",
            from_cents(col("cents")).alias("amount"),
            col("lines").alias("estimated_lines"),
            "total_lines",
        )
    )
