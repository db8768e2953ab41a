"""Serialize indicators to and from the JSON settings stored with analyses and runs.

A built-in indicator has a ``kind`` with an optional weight and thresholds. A custom indicator has
a name, a weight and an SQL condition::

    [{"kind": "large_amount", "weight": 5, "times_mean": 3},
     {"name": "manual", "weight": 2, "test": "journal = 'MANUAL'"}]
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerscope.errors import SettingsError
from ledgerscope.operators import indicators as rules
from ledgerscope.operators.indicators import BUILT_IN_INDICATORS, Indicator
from ledgerscope.operators.scoring import resolve_available_columns

_STATISTICS = {
    "scope_sizes": rules.SCOPE_SIZES,
    "party_totals": rules.PARTY_TOTALS,
    "unbalanced_documents": rules.UNBALANCED_DOCUMENTS,
    "repeated_amounts": rules.REPEATED_AMOUNTS,
}


def deserialize_settings(settings: str) -> list[Indicator]:
    """Parse a JSON settings string into indicators."""
    try:
        return [_deserialize_indicator(**config) for config in json.loads(settings)]
    except (KeyError, TypeError, ValueError) as error:
        raise SettingsError(
            f"Cannot read the settings {settings}: {error!r}"
        ) from error


def serialize_settings(indicators: Sequence[Indicator], lines: DataFrame) -> str:
    """Validate the indicators against the schema of ``lines`` and serialize them to JSON."""
    schema_df = resolve_available_columns(lines, indicators)
    configs = [
        {
            "name": ind.name,
            "weight": ind.weight,
            **(ind.recipe or _serialize_custom_indicator(ind, schema_df)),
        }
        for ind in indicators
    ]
    return json.dumps(configs, default=str)


def _deserialize_indicator(
    kind: str | None = None, name: str | None = None, **params
) -> Indicator:
    if kind:
        return replace(BUILT_IN_INDICATORS[kind](**params), name=name or kind)
    if not name:
        raise KeyError("name")
    statistics = tuple(
        _STATISTICS[stat_name] for stat_name in params.pop("statistics", ())
    )
    condition = expr(params.pop("test"))
    input_columns = tuple(params.pop("reads", ()))
    return Indicator(
        name, test=condition, statistics=statistics, reads=input_columns, **params
    )


def _serialize_custom_indicator(
    indicator: Indicator, schema_df: DataFrame
) -> Mapping[str, object]:
    stat_names = [
        name for name, stat in _STATISTICS.items() if stat in indicator.statistics
    ]
    if len(stat_names) < len(set(indicator.statistics)):
        raise SettingsError(
            f"{indicator.name} has a statistic of its own, which cannot be stored"
        )
    filtered_df = schema_df.filter(indicator.test)
    resolved_sql = filtered_df._jdf.queryExecution().analyzed().condition().sql()
    for sql in (indicator.test._jc.toString(), resolved_sql):
        if _has_same_semantics(schema_df, sql, filtered_df):
            return {
                "test": sql,
                "statistics": stat_names,
                "reads": list(indicator.reads),
            }
    raise SettingsError(
        f"The test of {indicator.name} cannot be stored; give it as expr(SQL)"
    )


def _has_same_semantics(df: DataFrame, condition: str, expected_df: DataFrame) -> bool:
    try:
        return df.filter(condition).sameSemantics(expected_df)
    except AnalysisException:
        return False
