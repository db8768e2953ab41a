"""Ledger line feature engineering for the supervised models."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    regexp_extract,
    translate,
)

from ledgerscope.audit.content import AUDIT_KEYWORDS
from ledgerscope.functions.dates import is_month_end, is_night, is_weekend
from ledgerscope.functions.money import line_amount, net_amount, coalesce_zero, to_cents
from ledgerscope.functions.text import is_blank

# Categorical features are hashed, so values unseen during training need no special handling.
_NUM_CATEGORY_BUCKETS = 256
_LATE_AFTER_DAYS = 30


def numeric_line_features() -> dict[str, Column]:
    """Return a line's numeric feature expressions, keyed by name."""
    cents = to_cents(line_amount())
    delay_days = datediff(col("posted_at").cast("date"), "effective_date")
    return {
        "log_amount": log1p(cents / 100),
        "whole_amount": (cents > 0) & (cents % 100 == 0),
        "whole_hundreds": (cents > 0) & (cents % 10000 == 0),
        "is_debit": net_amount() > 0,
        "weekend": is_weekend(col("effective_date")),
        "month_end": is_month_end(col("effective_date")),
        "night": is_night(col("posted_at")),
        "log_delay": log1p(greatest(delay_days, lit(0))),
        "late": delay_days > _LATE_AFTER_DAYS,
        "reversal": isnotnull("reverses_id"),
        "no_memo": is_blank(col("memo")),
        "keyword": col("memo").rlike(rf"(?i)\b(?:{'|'.join(AUDIT_KEYWORDS)})\b"),
    }


def categorical_line_features() -> dict[str, Column]:
    """Return a line's categorical features, coarse enough to generalize across ledgers."""
    return {
        "journal": col("journal"),
        "account_class": regexp_extract("account_id", "[1-9A-Za-z]", 0),
        "preparer_kind": translate("entered_by", "0123456789", ""),
    }


def extract_line_features(ledger: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the feature columns for each ledger row.

    Call this before deduplication to avoid shuffling long memos.
    """
    features = {**numeric_line_features(), **categorical_line_features()}
    return ledger.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in features.items()]
    )


def prepare_model_input(
    df: DataFrame, extra_numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast numeric features to double and fill nulls with 0."""
    numeric_cols = [*numeric_line_features(), *extra_numeric_cols]
    return df.withColumns(
        {name: coalesce_zero(col(name).cast("double")) for name in numeric_cols}
    )


def build_feature_stages(extra_numeric_cols: Sequence[str] = ()) -> list[Transformer]:
    """Build the pipeline stages that assemble the ``features`` vector column."""
    hasher = FeatureHasher(
        inputCols=list(categorical_line_features()),
        outputCol="categories",
        numFeatures=_NUM_CATEGORY_BUCKETS,
    )
    input_cols = [*numeric_line_features(), *extra_numeric_cols, "categories"]
    return [hasher, VectorAssembler(inputCols=input_cols, outputCol="features")]
