"""Row filters and column projections. Filters use simple predicates to allow pushdown."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerscope.errors import FilterError
from ledgerscope.functions.text import quoted

COMPARISONS = {
    "$eq": operator.eq,
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}


def filter_query(df: DataFrame, query: Mapping[str, Any]) -> DataFrame:
    """Return the rows that match every condition in ``query``. Nulls never match.

    A query maps each field to a value for an equality check, or to comparisons such as
    ``{"$gte": 1500, "$lt": 3000}``.
    """
    _require_fields(df, query)
    predicates = []
    for field, condition in query.items():
        bounds = condition if isinstance(condition, Mapping) else {"$eq": condition}
        if not bounds or not bounds.keys() <= COMPARISONS.keys():
            raise FilterError(
                f"{field} has operators {list(bounds)}; use {list(COMPARISONS)}"
            )
        column = col(quoted(field))
        predicates += [
            COMPARISONS[op](column, lit(value)) for op, value in bounds.items()
        ]
    return df.filter(reduce(operator.and_, predicates, lit(True)))


def filter_below(df: DataFrame, column: str, upper_bound: Any) -> DataFrame:
    """Return the rows where ``column`` is strictly less than ``upper_bound``."""
    return filter_query(df, {column: {"$lt": upper_bound}})


def filter_risk(df: DataFrame, min_risk: int) -> DataFrame:
    """Return the rows with a risk of at least ``min_risk``. Use 0 to match any non-null risk."""
    return filter_query(df, {"risk": {"$gte": min_risk}})


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Return the rows dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    return filter_query(df, {column: {"$gte": start, "$lt": end}})


def filter_equals(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Return the rows where each field in ``values`` equals the given value."""
    return filter_query(df, {field: {"$eq": value} for field, value in values.items()})


def select_fields(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Select the given fields, defaulting to all fields not marked as filter-only."""
    if fields is None:
        fields = [
            field.name for field in df.schema if not field.metadata.get("filter_only")
        ]
    _require_fields(df, fields)
    return df.select(*map(quoted, fields))


def _require_fields(df: DataFrame, fields: Iterable[str]) -> None:
    unknown_fields = sorted(set(fields) - set(df.columns))
    if unknown_fields:
        raise FilterError(
            f"Unknown fields {unknown_fields}; the table has {df.columns}"
        )
