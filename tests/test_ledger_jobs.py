"""Tests for ledger jobs: stored output, reports, idempotency and failure recovery."""

from datetime import date, timedelta

import pytest

from ledgerscope.operators import indicators
from ledgerscope.plans import ledger_runs, setup
from ledgerscope.plans.risky_transactions import ledger_to_risky_transactions
from ledgerscope.schemas import JOURNAL_LINES, JOURNAL_TRANSACTIONS, RESULT_ID
from ledgerscope.sources.csv_files import read_csv
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import ResultStore
from tests.builders import LOADED_AT, create_df, table, transaction
from tests.compare import sorted_column_values, rows_of


@pytest.fixture
def analyses():
    return table("analyses", {}, {"analysis_id": "a2", "engagement_id": "e2"})


@pytest.fixture
def chart():
    return table("account_chart", {"account_id": "1000"}, {"account_id": "4000"})


@pytest.fixture
def engagements():
    return table(
        "engagements", {}, {"engagement_id": "e2", "engagement_name": "Interim"}
    )


def test_csv_ledger_produces_export_and_reports(
    spark, workspace, tmp_path, analyses, chart, engagements
):
    (tmp_path / "ledger.csv").write_text(
        "Analysis ID,Source ID,Row ID,TXID,Effective Date,Account ID,Debit,Credit\n"
        "a1,s1,1,1,2022-04-30,1000-77,5,\n"
        "a1,s1,2,2,2022-04-13,1000,n/a,\n"
        "a1,s1,3,,2022-04-13,1000,5,\n"
        "a2,s2,4,1,2022-04-30,1000,5,\n"
        "a9,s3,5,1,2022-04-30,1000,5,\n"
    )
    exported_df = ledger_to_risky_transactions(
        workspace,
        tmp_path / "ledger.csv",
        tmp_path / "out",
        analyses,
        chart,
        engagements,
    )
    assert rows_of(exported_df, "analysis_id", "txid", "risk") == [("a1", 1, 5000)]
    assert read_csv(spark, tmp_path / "out").count() == 1

    rejected = rows_of(LedgerStore(workspace).rejected(), "rowid", "reject_reason")
    assert rejected == [(2, "BAD_VALUE"), (3, "NO_TRANSACTION")]
    blocked = rows_of(
        workspace.read_report("blocked_analyses"), "analysis_id", "reason"
    )
    assert blocked == [("a2", "UNMAPPED_ACCOUNTS"), ("a9", "UNKNOWN_ANALYSIS")]
    row_counts = rows_of(
        workspace.read_report("result_tables"), "logical_name", "row_count"
    )
    assert row_counts == [(JOURNAL_LINES, 1), (JOURNAL_TRANSACTIONS, 1)]
    assert "risk" in sorted_column_values(
        workspace.read_report("result_columns"), "field"
    )


def test_new_client_minimal_csv_is_analyzed_once_chart_is_complete(workspace, tmp_path):
    (tmp_path / "ledger.csv").write_text(
        "rowid,txid,effective_date,account_id,debit,credit\n1,7,2022-04-30,4000,5,\n"
    )

    def run_job(chart_code: str) -> list[int]:
        exported_df = ledger_to_risky_transactions(
            workspace,
            tmp_path / "ledger.csv",
            tmp_path / "out",
            table("analyses"),
            create_df("account_id string, category string", [(chart_code, "any")]),
            table("engagements"),
            organization_name="New client",
            indicators=[indicators.weekend()],
            new=setup.AnalysisSpec(
                "FY21", "CHF", [(date(2021, 7, 1), date(2022, 6, 30))]
            ),
        )
        return sorted_column_values(exported_df, "txid")

    assert run_job("1") == []
    assert run_job("4") == [7]
    engagements_df = setup.get_engagement_table(workspace).read()
    assert sorted_column_values(engagements_df, "organization_name") == ["New client"]
    (source_id,) = sorted_column_values(LedgerStore(workspace).lines(), "source_id")
    assert source_id.endswith(str(tmp_path / "ledger.csv"))
    (analysis,) = setup.get_analysis_table(workspace).read().collect()
    assert (analysis.analysis_name, analysis.currency_code) == ("FY21", "CHF")
    assert analysis.periods[0].start_date == date(2021, 7, 1)
    assert sorted_column_values(LedgerStore(workspace).lines(), "period_id") == [
        analysis.periods[0].period_id
    ]


def test_blocked_analysis_has_link_but_no_result(
    workspace, analyses, chart, engagements
):
    lines = [
        line for n in (1, 2, 9) for line in transaction(n, "5", analysis_id=f"a{n}")
    ]
    ledger_df = table("journal_lines", *lines).withColumnRenamed(
        "transaction_id", "TXID"
    )
    summary_df = ledger_runs.first_analysis_run(
        workspace, ledger_df, analyses, chart, engagements
    )
    completed, blocked = sorted(summary_df.collect(), key=lambda row: row.analysis_id)
    assert completed.link.endswith(
        f"/analysis/{completed.analysis_result_id}/analyze/risk-overview?"
    )
    assert (blocked.status, blocked.analysis_result_id) == ("BLOCKED", None)
    assert blocked.link.endswith("/engagement/e2/analysis-list")
    assert sorted_column_values(ResultStore(workspace).runs(), "analysis_id") == ["a1"]
    assert set(sorted_column_values(LedgerStore(workspace).lines(), "period_id")) == {
        "DEFAULT"
    }
    assert rows_of(workspace.read_report("skipped_sources")) == [("a9", "s1", 2)]


def test_rerun_publishes_atomically_and_retry_is_idempotent(
    workspace, analyses, chart, stop_at
):
    def append_batch(batch_id: int):
        source_df = table(
            "journal_lines", *transaction(batch_id, "5", source_id=f"s{batch_id}")
        )
        return ledger_runs.append_and_rerun_analysis(
            workspace,
            source_df,
            analyses,
            chart,
            [indicators.duplicate_amount()],
            f"day {batch_id}",
        )

    store = ResultStore(workspace)
    first_result_id = append_batch(1).first().analysis_result_id
    with stop_at(JOURNAL_TRANSACTIONS):
        append_batch(2)
    assert (
        sorted_column_values(store.scan_result(JOURNAL_LINES), RESULT_ID)
        == [first_result_id] * 2
    )

    assert append_batch(2).first() == append_batch(2).first()
    assert sorted_column_values(store.runs(), "run_state") == ["COMPLETED"] * 2
    assert sorted_column_values(store.scan_result(JOURNAL_LINES), "risk") == [10000] * 4
    assert (
        sorted_column_values(store.scan_result(JOURNAL_LINES, first_result_id), "risk")
        == [0] * 2
    )
    assert LedgerStore(workspace).lines().count() == 4


def test_resume_overwrites_only_results_of_incomplete_runs(workspace, stop_at):
    runs_df = table(
        "analysis_runs",
        {},
        {"run_seq": 2, RESULT_ID: "r2", "run_state": "FAILED"},
        {"run_seq": 3, RESULT_ID: "r3", "run_state": "RUNNING", "analysis_id": "a2"},
    )
    existing_rows = [
        {RESULT_ID: result_id, "logical_name": name, "rowid": 999}
        for result_id in ("r1", "r2", "r3")
        for name in (JOURNAL_LINES, JOURNAL_TRANSACTIONS)
    ]
    after_cutoff = LOADED_AT + timedelta(microseconds=1)
    ledger_df = table(
        "journal_lines",
        *transaction(1, "5"),
        *transaction(2, "5", loaded_at=after_cutoff),
        *transaction(3, "5", loaded_at=after_cutoff, analysis_id="a2"),
    )
    store = ResultStore(workspace).start_as(
        runs_df, table("result_rows", *existing_rows)
    )

    def resume() -> list[str]:
        resumed_df = ledger_runs.resume_stopped_runs(
            store, ledger_df, [indicators.weekend()]
        )
        return sorted_column_values(resumed_df, RESULT_ID)

    with stop_at("runs"):
        resume()
    assert sorted_column_values(store.runs(), "run_state") == [
        "COMPLETED",
        "FAILED",
        "RUNNING",
    ]
    assert resume() == ["r2", "r3"]
    assert resume() == []
    lines, transactions = (
        rows_of(store.table(name).read(), RESULT_ID, "rowid")
        for name in (JOURNAL_LINES, JOURNAL_TRANSACTIONS)
    )
    assert lines == [("r1", 999), ("r2", 10), ("r2", 11)]
    assert transactions == [("r1", 999), ("r2", 10)]


def test_register_engagements_is_idempotent(workspace, engagements):
    target = setup.get_engagement_table(workspace).start_as(engagements)
    names = [("Org", "Audit"), ("Org", "audit"), ("New", "Audit"), ("New", "Interim")]
    uploads_df = table(
        "upload_records",
        *[{"organization_name": o, "engagement_name": e} for o, e in names],
    )
    first_df, second_df = (
        setup.register_engagements(target, uploads_df) for _ in range(2)
    )
    keys = ("organization_name", "engagement_name", "organization_id", "engagement_id")
    assert (
        rows_of(first_df, *keys)
        == rows_of(second_df, *keys)
        == rows_of(target.read(), *keys)
    )
    assert [
        df.filter("engagement_created").count() for df in (first_df, second_df)
    ] == [3, 0]
    assert len(set(sorted_column_values(first_df, "organization_id"))) == 2


def test_verify_account_mappings_is_idempotent(workspace, analyses):
    chart_df = table(
        "account_chart", {"account_id": "1", "verified": None, "account_name": "Assets"}
    )
    target = setup.get_mapping_table(workspace).start_as(chart_df)
    ledger_df = table("journal_lines", *transaction(1, "5"))
    first_df, second_df = (
        setup.verify_account_mappings(target, ledger_df, analyses) for _ in range(2)
    )
    assert sorted_column_values(first_df, "action") == [
        "INSERTED",
        "INSERTED",
        "UPDATED",
    ]
    assert sorted_column_values(second_df, "action") == ["UNCHANGED"] * 3
    assert rows_of(
        target.read(), "account_id", "account_name", "category", "verified"
    ) == [
        ("1", "Assets", "cash", True),
        ("1000", None, "cash", True),
        ("4000", None, None, False),
    ]
