"""Exact decimal arithmetic on ledger amounts."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    element_at,
    length,
    lit,
    regexp_extract,
    rtrim,
    when,
)

from ledgerscope.functions.text import is_full_match
from ledgerscope.schemas import MONEY_TYPE, TOTAL

# Benford's law: expected frequency of each leading digit from 1 to 9, per 10000 amounts.
BENFORD_PER_10000 = (3010, 1761, 1249, 969, 792, 669, 580, 512, 458)


def to_fraction(number: float) -> Fraction:
    """Convert a number via its decimal string, so 1.8 becomes 9/5 without floating-point error."""
    return Fraction(str(number))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def net_amount() -> Column:
    """Return a line's debit minus its credit, treating nulls as 0."""
    return coalesce_zero("debit") - coalesce_zero("credit")


def line_amount() -> Column:
    """Return the absolute net amount of a line."""
    return F.abs(net_amount())


def total(amount: Column | str) -> Column:
    """Sum amounts as a high-precision decimal, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which are cheaper to compare, hash and shuffle."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a high-precision decimal amount."""
    return cents.cast("decimal(35,0)") * lit("0.01").cast("decimal(2,2)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of integer or decimal operands."""
    return call_function("div", dividend, lit(divisor))


def first_digit(cents: Column) -> Column:
    """Return the leading digit of an amount in cents, or null if it is not positive."""
    return when(cents > 0, F.ascii(cents.cast("string")) - ord("0"))


def benford_per_10000(digit: Column) -> Column:
    """Return the expected Benford frequency of a leading digit, per 10000 amounts."""
    return element_at(lit(list(BENFORD_PER_10000)), digit)


def parse_money(text: Column) -> Column:
    """Parse a fixed-point decimal that fits the money type without rounding, or return null."""
    money_pattern = r"[+-]?(?:[0-9]+(?:\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)"
    return when(is_full_match(text, money_pattern), text.try_cast(MONEY_TYPE))


def parse_scientific_money(text: Column) -> Column:
    """Parse like ``parse_money``, allowing scientific notation without converting to double."""
    number_pattern = r"\A-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
    integer_part, fractional_part, exponent = (
        regexp_extract(text, number_pattern, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fractional_part), lit("0"))
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    scale = length(digits) - length(integer_part) - exponent_value
    return (
        when(integer_part == "", None)
        .when(digits == "", lit(0).cast(MONEY_TYPE))
        .when(scale.between(-16, 2), text.try_cast(MONEY_TYPE))
    )
