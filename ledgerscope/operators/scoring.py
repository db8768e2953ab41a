"""Rule-based risk scores from 0 to 10000: the triggered indicators' share of the total weight.

The arithmetic is exact, so a score does not depend on partitioning or row order. Group
statistics are aggregated and joined back instead of computed with window functions because
ledgers are skewed: a few accounts hold most of the lines.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    when,
)

from ledgerscope.errors import ColumnMappingError
from ledgerscope.functions.money import (
    integer_divide,
    first_digit,
    line_amount,
    net_amount,
    to_cents,
    total,
)
from ledgerscope.functions.risk import MAX_RISK
from ledgerscope.functions.text import quoted
from ledgerscope.operators import indicators as rules
from ledgerscope.operators.columns import coerce_date
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.ledger import accepted_lines
from ledgerscope.scale.joins import flag_matching_keys, lookup
from ledgerscope.scale.parallel import materialize_all
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import small_tasks
from ledgerscope.schemas import MONEY_TYPE, TOTAL


@dataclass(frozen=True)
class SubledgerRoles:
    """Mapping of scoring roles to subledger columns. Statistics are computed per ``scope``."""

    entry_id: str
    party: str
    date: str
    amount: str
    scope: str = "analysis_id"


VENDOR_ROLES = SubledgerRoles(
    entry_id="entry_id", party="vendor_id", date="date", amount="amount"
)


def score_lines(
    ledger: DataFrame,
    indicators: Sequence[Indicator] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score a raw ledger after deduplicating rows and dropping incomplete lines.

    ``keep`` lists additional ledger columns to include in the result.
    """
    lines = accepted_lines(ledger, *keep, *rules.get_required_columns(indicators))
    return score_accepted_lines(materialize(lines), indicators)


def score_accepted_lines(
    lines: DataFrame, indicators: Sequence[Indicator] | None = None
) -> DataFrame:
    """Add ``txid``, ``amount``, one flag per indicator and ``risk`` to distinct, complete lines.

    Each analysis is scored independently. Materialize ``lines`` first, as it is scanned repeatedly.
    """
    active_indicators = (
        rules.get_ledger_indicators() if indicators is None else indicators
    )
    return _score_rows(*_prepare_ledger_roles(lines), active_indicators)


def resolve_available_columns(
    lines: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Return a DataFrame with the columns available to the indicators, without running a Spark job.

    Raises if the weights are invalid or an indicator references an unavailable column.
    """
    _compute_weighted_risk(indicators)
    custom_indicators = [indicator for indicator in indicators if not indicator.recipe]
    if not custom_indicators:
        return lines
    entries = _with_role_columns(*_prepare_ledger_roles(lines))
    for statistic in _get_required_statistics(indicators):
        entries = entries.join(statistic.over(entries), list(statistic.keys))
    for indicator in custom_indicators:
        try:
            entries.filter(indicator.test)
        except AnalysisException as error:
            reason = error.getMessage()
            raise ColumnMappingError(
                f"Cannot apply {indicator.name}: {reason}"
            ) from error
    return entries


def score_transactions(
    lines: DataFrame,
    by: Sequence[str] = ("analysis_id",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate scored lines by transaction, using the maximum line risk as the transaction's risk.

    ``rowid`` and ``company_code`` come from the transaction's first line. ``extra_aggs`` lists
    additional aggregate expressions to compute.
    """
    aggs = [
        F.max("risk").alias("risk"),
        min_by("rowid", struct(-col("risk"), "rowid")).alias("riskiest_rowid"),
        F.min("effective_date").alias("effective_date"),
        count("*").alias("line_count"),
        total("debit").alias("total_debit"),
        total("credit").alias("total_credit"),
        F.min("rowid").alias("rowid"),
    ]
    if "company_code" in lines.columns:
        aggs.append(min_by("company_code", "rowid").alias("company_code"))
    # This is a sort-based aggregation, which is fastest with a high-cardinality key first.
    return lines.groupBy("txid", *by).agg(*aggs, *extra_aggs)


def score_subledger(
    entries: DataFrame,
    roles: SubledgerRoles,
    indicators: Sequence[Indicator] | None = None,
) -> DataFrame:
    """Add one flag per indicator and ``risk`` to distinct subledger entries.

    The date may be a string. Entries missing a party, date or amount are still scored; indicators
    that need the missing value are false. Materialize ``entries`` first, as it is scanned repeatedly.
    """
    role_columns = {
        rules.SCOPE: col(roles.scope),
        rules.PARTY: col(roles.party),
        rules.DOCUMENT: col(roles.entry_id),
        rules.DAY: col(roles.date),
        rules.NET_CENTS: to_cents(col(roles.amount).cast(MONEY_TYPE)),
    }
    active_indicators = (
        rules.get_subledger_indicators() if indicators is None else indicators
    )
    return _score_rows(entries, role_columns, active_indicators)


def format_triggered_flags(indicators: Sequence[Indicator]) -> Column:
    """Return the comma-separated names of the indicators triggered on a scored row."""
    return concat_ws(",", *[when(col(ind.name), ind.name) for ind in indicators])


def _prepare_ledger_roles(lines: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    roles = {
        rules.SCOPE: col("analysis_id"),
        rules.PARTY: col("account_id"),
        rules.DOCUMENT: col("transaction_id"),
        rules.DAY: col("effective_date"),
        rules.NET_CENTS: to_cents(net_amount()),
    }
    output_columns = {
        "txid": col("transaction_id"),
        "amount": line_amount().cast(TOTAL),
    }
    return lines.withColumns(output_columns), roles


def _with_role_columns(df: DataFrame, roles: dict[str, Column]) -> DataFrame:
    return (
        coerce_date(df.withColumns(roles), rules.DAY)
        .withColumn(rules.CENTS, F.abs(rules.NET_CENTS))
        .withColumn(rules.DIGIT, first_digit(col(rules.CENTS)))
    )


def _get_required_statistics(indicators: Sequence[Indicator]) -> list[rules.Statistic]:
    """Return the distinct group statistics that the indicators require.

    Per-transaction statistics come last, so a shuffle join leaves rows partitioned by transaction.
    """
    required = dict.fromkeys(
        stat for indicator in indicators for stat in indicator.statistics
    )
    return sorted(required, key=lambda statistic: rules.DOCUMENT in statistic.keys)


def _score_rows(
    df: DataFrame, roles: dict[str, Column], indicators: Sequence[Indicator]
) -> DataFrame:
    risk, entries = _compute_weighted_risk(indicators), _with_role_columns(df, roles)
    statistics = _get_required_statistics(indicators)
    with small_tasks(df.sparkSession):
        summaries = materialize_all(
            *[statistic.over(entries) for statistic in statistics]
        )
    for statistic, summary in zip(statistics, summaries, strict=True):
        if statistic.flag:
            entries = flag_matching_keys(
                entries, summary, statistic.keys, statistic.flag
            )
        else:
            entries = lookup(entries, summary, statistic.keys)
    flags = {
        indicator.name: coalesce(indicator.test, lit(False)) for indicator in indicators
    }
    output_columns = map(quoted, dict.fromkeys([*df.columns, *flags]))
    flagged = entries.withColumns(flags).select(*output_columns)
    return flagged.withColumn("risk", risk)


def _compute_weighted_risk(indicators: Sequence[Indicator]) -> Column:
    weights = {
        indicator.name: rules.to_fraction(indicator.weight) for indicator in indicators
    }
    if len(weights) < len(indicators):
        raise ValueError("Each indicator needs a name of its own")
    if sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights cannot be negative, and at least one must be positive"
        )
    common_denominator = math.lcm(*[weight.denominator for weight in weights.values()])
    int_weights = {
        name: int(weight * common_denominator) for name, weight in weights.items()
    }
    weighted_sum = sum(
        col(name).cast("bigint") * weight for name, weight in int_weights.items()
    )
    return integer_divide(weighted_sum * MAX_RISK, sum(int_weights.values())).cast(
        "int"
    )
