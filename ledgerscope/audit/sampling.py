"""Audit sampling. Both methods are deterministic and independent of input row order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    least,
    lit,
    sha2,
    shiftright,
    when,
)

from ledgerscope.audit.amounts import get_positive_amount_lines
from ledgerscope.functions.money import integer_divide, from_cents, total
from ledgerscope.functions.risk import risk_band
from ledgerscope.operators.ledger import TRANSACTION_KEY
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.ordered import running_totals, top_per_key
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import RESULT_ID

SAMPLE_SIZES = {"LOW": 5, "MEDIUM": 10, "HIGH": 25}

# Lines whose rowids differ only in this many low bits share a block (at most 256 lines).
_BLOCK_BITS = 8


def risk_stratified_sample(
    df: DataFrame, sizes: Mapping[str, int] = SAMPLE_SIZES
) -> DataFrame:
    """Sample the given number of result rows per analysis and risk band, in hash order.

    ``sampling_weight`` is the number of rows in the band that each sampled row represents.
    """
    stratum_key = ["analysis_id", "band"]
    with_band = df.filter(isnotnull("risk")).withColumn("band", risk_band(col("risk")))
    row_hash = sha2(concat(RESULT_ID, lit(":"), "rowid"), 256)
    sample_size = coalesce(
        *[when(col("band") == band, size) for band, size in sizes.items()]
    )
    ranked = top_per_key(
        with_band, stratum_key, [row_hash], max(sizes.values()), "draw_order"
    )
    band_sizes = with_band.groupBy(*stratum_key).agg(count("*").alias("band_size"))
    weight = col("band_size") / least("band_size", sample_size)
    return (
        ranked.filter(col("draw_order") <= sample_size)
        .join(band_sizes, stratum_key)
        .select(
            "analysis_id", "rowid", "txid", "risk", "band", "draw_order", "band_size"
        )
        .withColumn("sampling_weight", weight)
    )


def monetary_unit_sample(ledger: DataFrame, points: int = 100) -> DataFrame:
    """Sample lines at evenly spaced selection points along each ledger's cumulative amount.

    A line's selection probability grows with its amount, and ``hits`` counts the points that fall
    within it. To avoid sorting the whole ledger, points are located using per-block totals, and
    only blocks containing a point are processed at line level.
    """

    def count_points_up_to(cumulative: Column) -> Column:
        return integer_divide(
            cumulative * (2 * points) + col("whole"), col("whole") * 2
        )

    def count_hits(end_col: str, amount_col: str) -> Column:
        return count_points_up_to(col(end_col)) - count_points_up_to(
            col(end_col) - col(amount_col)
        )

    def get_line_amounts(df: DataFrame, *columns: str) -> DataFrame:
        return get_positive_amount_lines(df, *columns).withColumn(
            "amount", from_cents(col("cents"))
        )

    block_key = ["analysis_id", "block"]
    ledger = ledger.withColumn("block", shiftright("rowid", _BLOCK_BITS))
    blocks = (
        get_line_amounts(ledger, *block_key)
        .groupBy(*block_key)
        .agg(total("amount").alias("block_amount"))
    )
    blocks = materialize(blocks)
    ledger_totals = blocks.groupBy("analysis_id").agg(
        total("block_amount").alias("whole")
    )
    block_ends = running_totals(
        blocks, ["analysis_id"], ["block"], {"block_end": "block_amount"}
    )
    with_totals = join_back(block_ends, ledger_totals, "analysis_id", "inner")
    selected_blocks = materialize(
        with_totals.filter(count_hits("block_end", "block_amount") > 0)
    )

    lines = get_line_amounts(
        lookup(ledger, selected_blocks, block_key, "semi"), *TRANSACTION_KEY, "block"
    )
    block_cumsum = F.sum("amount").over(Window.partitionBy(*block_key).orderBy("rowid"))
    return (
        lookup(lines, selected_blocks, block_key, "inner")
        .withColumn(
            "cumulative_amount", col("block_end") - col("block_amount") + block_cumsum
        )
        .withColumn("hits", count_hits("cumulative_amount", "amount").cast("int"))
        .filter(col("hits") > 0)
        .select(
            "analysis_id",
            "rowid",
            "transaction_id",
            "amount",
            "cumulative_amount",
            "hits",
        )
    )
