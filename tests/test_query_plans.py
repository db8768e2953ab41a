"""Physical plan tests for predicate pushdown, column pruning, join strategy and shuffle counts."""

import re

import pytest

from ledgerscope.queries import discover_queries
from tests.compare import executed_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name: executed_plan(discover_queries()[name](spark, awkward_dir))


def test_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = plan_of("filter_query").partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(risk,1500)" in pushed_filters
    assert "LessThan(effective_date,2022-06-01)" in pushed_filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("assign_periods", 1),
        ("map_ledger_accounts", 1),
        ("trial_balance", 2),
        ("score_lines", 0),
    ],
)
def test_small_tables_are_broadcast_and_memo_column_is_pruned(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|EvalPython|SinglePartition|memo", plan
    )
