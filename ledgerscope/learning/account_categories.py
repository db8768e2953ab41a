"""Account category prediction from account names and usage, independent of account numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    get,
    isnotnull,
    lit,
    ln,
    log1p,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from ledgerscope.functions.money import net_amount, coalesce_zero
from ledgerscope.operators.accounts import CHART_KEY, with_engagement_id
from ledgerscope.operators.ledger import ACCOUNT_KEY, distinct_lines
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.scratch import materialize

_NUM_TERM_BUCKETS = 1 << 13
_SMOOTHING = 0.01

# Bias term: every account has this bucket with weight 1, which contributes the class prior.
_PRIOR_BUCKET = -1


def learn_account_categories(
    ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Predict categories for unverified accounts with postings, training on verified accounts.

    The model is naive Bayes over account name tokens and journal/side combinations, collected
    from all of an account's lines. The unverified ``chart_category`` is included for
    comparison only.
    """
    labels = chart.select(
        *CHART_KEY, col("category").alias("chart_category"), "verified"
    )
    terms = materialize(
        lookup(_compute_term_frequencies(ledger, analyses), labels, CHART_KEY)
    )
    is_labeled = col("verified").eqNullSafe(True) & isnotnull("chart_category")
    model = (
        terms.filter(is_labeled)
        .groupBy("slot", col("chart_category").alias("category"))
        .agg(F.sum("weight").alias("seen"), F.sum("total_weight").alias("total_seen"))
    )

    # The prior bucket scores all terms as unseen; the other buckets correct for observed terms.
    unseen_log_prob = ln(
        _SMOOTHING / (col("total_seen") + _SMOOTHING * _NUM_TERM_BUCKETS)
    )
    log_score = when(
        col("slot") == _PRIOR_BUCKET, ln("seen") + col("total_weight") * unseen_log_prob
    ).otherwise(col("weight") * log1p(col("seen") / _SMOOTHING))
    account_cols = [*CHART_KEY, "chart_category"]
    scores = join_back(terms.filter(~is_labeled), model, "slot").groupBy(
        *account_cols, "category"
    )
    scores = scores.agg(F.sum(log_score).alias("score"))
    odds = exp(col("score") - F.max("score").over(Window.partitionBy(*account_cols)))
    best_category = min_by(
        "category", struct(-F.round(coalesce_zero("odds"), 9), "category")
    )
    return (
        scores.withColumn("odds", odds)
        .groupBy(*account_cols)
        .agg(
            best_category.alias("predicted_category"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def _compute_term_frequencies(ledger: DataFrame, analyses: DataFrame) -> DataFrame:
    """Compute the share of each account's lines (``weight``) with a term in each hash ``slot``.

    Terms are the unigrams and bigrams of the account name, plus the journal/side combination.
    """
    side = when(net_amount() < 0, "credit").otherwise("debit")
    usage = concat_ws("/", "journal", side).alias("usage")
    lines = distinct_lines(
        ledger.filter(isnotnull("account_id")), *ACCOUNT_KEY, "account_name", usage
    )
    usage_groups = with_engagement_id(lines, analyses, "inner").groupBy(
        *CHART_KEY, "account_name", "usage"
    )
    normalized_name = lower(coalesce("account_name", lit("")))
    bigrams = transform(
        "words", lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    buckets = transform(
        concat("words", bigrams, array("usage")),
        lambda term: pmod(F.hash(term), _NUM_TERM_BUCKETS),
    )
    counts = (
        usage_groups.count()
        .withColumn("words", regexp_extract_all(normalized_name, lit(r"\p{L}+"), 0))
        .withColumn(
            "slot", explode(array_append(array_distinct(buckets), _PRIOR_BUCKET))
        )
        .groupBy(*CHART_KEY, "slot")
        .agg(F.sum("count").alias("lines"))
    )
    account_window = Window.partitionBy(*CHART_KEY)
    total_lines = F.max("lines").over(account_window)
    return counts.select(
        *CHART_KEY,
        "slot",
        (col("lines") / total_lines).alias("weight"),
        (F.sum("lines").over(account_window) / total_lines - 1).alias("total_weight"),
    )
