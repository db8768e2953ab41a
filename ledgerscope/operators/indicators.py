"""The tests behind a risk score, and the group statistics that they compare an entry with.

The same tests serve ledgers and subledgers, because they read columns by role. The weights and
thresholds are uncalibrated defaults. The digit, duplicate and round-amount tests are customary
in audit; see Nigrini and Mittermaier, "The Use of Benford's Law as an Aid in Analytical
Procedures" (1997).
"""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import wraps

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, element_at

from ledgerscope.functions.dates import is_month_end, is_weekend
from ledgerscope.functions.money import benford_per_10000, to_fraction

# Role columns, which the scorer adds to its input.
SCOPE = "_scope"  # the population that statistics cover, such as one analysis
PARTY = "_party"  # the account, vendor or customer
DOCUMENT = "_document"  # the transaction or entry
DAY = "_day"
NET_CENTS = "_net_cents"  # the signed amount
CENTS = "_cents"  # the absolute amount
DIGIT = "_digit"  # its first nonzero digit

_WHOLE_NUMBER = "decimal(19,0)"


@dataclass(frozen=True)
class Statistic:
    """Figures per group of entries. A group may be left out where they would flag nothing.

    ``flag`` names the only figure of a statistic that lists just the groups for which it is true.
    """

    keys: tuple[str, ...]
    summarize: Callable[[GroupedData], DataFrame]
    flag: str | None = None

    def over(self, entries: DataFrame) -> DataFrame:
        """The figures for the given entries. An entry with a null key belongs to no group."""
        for key in self.keys:
            entries = entries.filter(col(key).isNotNull())
        return self.summarize(entries.groupBy(*self.keys))


@dataclass(frozen=True, eq=False)
class Indicator:
    """A named test that adds its weight to an entry's score. A null outcome counts as false.

    A custom one needs a boolean column and the names of the further input columns that it reads:
    ``Indicator("manual", 15, col("journal") == "MANUAL", reads=("journal",))``.
    """

    name: str
    weight: float
    test: Column
    statistics: tuple[Statistic, ...] = ()
    reads: tuple[str, ...] = ()
    recipe: Mapping[str, object] | None = None


# The functions that make the built-in indicators, by name.
BUILT_IN_INDICATORS: dict[str, Callable[..., Indicator]] = {}


def _built_in(make: Callable[..., Indicator]) -> Callable[..., Indicator]:
    """Note in each indicator the kind and thresholds from which it can be made again."""

    @wraps(make)
    def made(*arguments, **options) -> Indicator:
        given = inspect.signature(make).bind(*arguments, **options)
        given.apply_defaults()
        thresholds = {
            name: value for name, value in given.arguments.items() if name != "weight"
        }
        return replace(
            make(*arguments, **options), recipe={"kind": make.__name__, **thresholds}
        )

    BUILT_IN_INDICATORS[make.__name__] = made
    return made


def get_required_columns(indicators: Sequence[Indicator] | None) -> list[str]:
    """The further input columns that these indicators need. The standard ones need none."""
    return [column for indicator in indicators or () for column in indicator.reads]


def _scope_sizes(entries: GroupedData) -> DataFrame:
    per_digit = [count_if(col(DIGIT) == digit) for digit in range(1, 10)]
    return entries.agg(
        count("*").alias("_scope_size"), array(*per_digit).alias("_digit_sizes")
    )


def _party_totals(entries: GroupedData) -> DataFrame:
    return entries.agg(
        count(CENTS).alias("_party_size"),
        F.sum(col(CENTS).cast(_WHOLE_NUMBER)).alias("_party_cents"),
    )


def _unbalanced_documents(entries: GroupedData) -> DataFrame:
    differs = F.sum(col(NET_CENTS).cast(_WHOLE_NUMBER)) != 0
    return entries.agg(differs.alias("_unbalanced")).filter("_unbalanced")


def _repeated_amounts(entries: GroupedData) -> DataFrame:
    return entries.agg((F.min(DOCUMENT) != F.max(DOCUMENT)).alias("_repeated")).filter(
        "_repeated"
    )


SCOPE_SIZES = Statistic((SCOPE,), _scope_sizes)
PARTY_TOTALS = Statistic((SCOPE, PARTY), _party_totals)
UNBALANCED_DOCUMENTS = Statistic(
    (SCOPE, DOCUMENT), _unbalanced_documents, "_unbalanced"
)
REPEATED_AMOUNTS = Statistic((SCOPE, PARTY, CENTS), _repeated_amounts, "_repeated")


@_built_in
def large_amount(weight: float = 2500, times_mean: float = 1.8) -> Indicator:
    """The amount is more than ``times_mean`` times the mean of its account or party."""
    scaled = col(CENTS).cast(_WHOLE_NUMBER) * col("_party_size")
    test = _exceeds_ratio(scaled, to_fraction(times_mean), col("_party_cents"))
    return Indicator("large_amount", weight, test, (PARTY_TOTALS,))


@_built_in
def unbalanced(weight: float = 2000) -> Indicator:
    """The debits and credits of the line's transaction differ."""
    return Indicator("unbalanced", weight, col("_unbalanced"), (UNBALANCED_DOCUMENTS,))


@_built_in
def rare_account(weight: float = 1500, share: float = 0.01) -> Indicator:
    """The account has less than ``share`` of the ledger's lines."""
    test = _exceeds_ratio(
        col("_scope_size"), 1 / to_fraction(share), col("_party_size")
    )
    return Indicator("rare_account", weight, test, (SCOPE_SIZES, PARTY_TOTALS))


@_built_in
def duplicate_amount(weight: float = 1000) -> Indicator:
    """The same account or party has the same amount in another transaction or entry."""
    return Indicator("duplicate_amount", weight, col("_repeated"), (REPEATED_AMOUNTS,))


@_built_in
def weekend(weight: float = 1000) -> Indicator:
    """The entry is dated on a Saturday or Sunday."""
    return Indicator("weekend", weight, is_weekend(col(DAY)))


@_built_in
def month_end(weight: float = 1000, days: int = 3) -> Indicator:
    """The entry is dated in the last ``days`` of a month."""
    return Indicator("month_end", weight, is_month_end(col(DAY), days))


@_built_in
def round_amount(weight: float = 500) -> Indicator:
    """The amount is a whole number other than zero."""
    return Indicator("round_amount", weight, (col(CENTS) > 0) & (col(CENTS) % 100 == 0))


@_built_in
def leading_digit(weight: float = 500, times_expected: float = 2) -> Indicator:
    """The first digit is over ``times_expected`` times as common as Benford's law predicts."""
    observed = element_at("_digit_sizes", col(DIGIT)) * 10000
    expected = benford_per_10000(col(DIGIT)) * col("_scope_size")
    test = _exceeds_ratio(observed, to_fraction(times_expected), expected)
    return Indicator("leading_digit", weight, test, (SCOPE_SIZES,))


def get_ledger_indicators() -> list[Indicator]:
    """The standard tests for journal lines. Their weights add up to 10000."""
    return [
        large_amount(),
        unbalanced(),
        rare_account(),
        duplicate_amount(),
        weekend(),
        month_end(),
        round_amount(),
        leading_digit(),
    ]


def get_subledger_indicators() -> list[Indicator]:
    """The standard tests for subledgers, whose entries have one side and mostly rare parties."""
    return [
        test
        for test in get_ledger_indicators()
        if test.name not in ("unbalanced", "rare_account")
    ]


def _exceeds_ratio(value: Column, factor: Fraction, base: Column) -> Column:
    return value * factor.denominator > base * factor.numerator
