"""Parse saved JSON filters into columns so all can be evaluated in one pass over the results."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, coalesce, col, lit, size, struct

from ledgerscope.functions.dates import parse_date
from ledgerscope.functions.records import (
    json_keys,
    json_member,
    json_object,
    json_value,
)
from ledgerscope.operators.filters import COMPARISONS

# The fields (with their data types) and range operators supported in saved filters.
FILTER_FIELDS = {
    "rowid": "bigint",
    "txid": "bigint",
    "risk": "bigint",
    "effective_date": "date",
    "company_code": "string",
}
RANGE_OPERATORS = ("$gte", "$lt")


def parse_saved_filters(requests: DataFrame, column: str = "export_query") -> DataFrame:
    """Parse each request's filter into a typed ``limits`` struct and a ``valid_filter`` flag.

    A null filter matches every row. A filter is invalid if it has malformed JSON, an unknown
    field or operator, or a value of the wrong type.
    """
    parsed = requests.withColumn("_query", json_object(coalesce(column, lit("{}"))))
    query = col("_query")
    limits = struct(
        *[
            _parse_limits(json_member(query, f), dtype).alias(f)
            for f, dtype in FILTER_FIELDS.items()
        ]
    )
    checks = [size(array_except(json_keys(query), lit(list(FILTER_FIELDS)))) == 0]
    for field in FILTER_FIELDS:
        raw_condition, field_limits = json_member(query, field), col("limits")[field]
        num_bounds = sum(
            field_limits[op].isNotNull().cast("int") for op in RANGE_OPERATORS
        )
        all_bounds_parsed = (num_bounds > 0) & (
            num_bounds == size(json_keys(raw_condition))
        )
        checks.append(
            raw_condition.isNull() | field_limits["$eq"].isNotNull() | all_bounds_parsed
        )
    is_valid = coalesce(reduce(operator.and_, checks), lit(False))
    return (
        parsed.withColumn("limits", limits)
        .withColumn("valid_filter", is_valid)
        .drop("_query")
    )


def within_limits() -> Column:
    """Build a join condition that checks a result row against a request's ``limits``."""
    conditions = []
    for field in FILTER_FIELDS:
        for op in ("$eq", *RANGE_OPERATORS):
            limit = col("limits")[field][op]
            conditions.append(limit.isNull() | COMPARISONS[op](col(field), limit))
    return reduce(operator.and_, conditions)


def _parse_limits(condition: Column, data_type: str) -> Column:
    def parse_value(value: Column) -> Column:
        if data_type == "date":
            return parse_date(json_value(value, "string"), padded=True)
        return json_value(value, data_type)

    bounds = [
        parse_value(json_member(condition, op)).alias(op) for op in RANGE_OPERATORS
    ]
    return struct(parse_value(condition).alias("$eq"), *bounds)
