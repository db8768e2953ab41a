"""Tests for upload ingestion jobs. All records, including the malformed ones, are synthetic."""

from datetime import date, timedelta

from ledgerscope.operators.columns import GENERAL_LEDGER, map_columns
from ledgerscope.operators.indicators import weekend
from ledgerscope.plans import loading, onboarding, setup
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.uploads import UploadStore
from tests.builders import LOADED_AT, csv_upload, json_upload, table, transaction
from tests.compare import rows_of


def test_reingesting_source_overwrites_only_that_source(workspace):
    valid_csv = "1,1,2022-4-5,0042,5,"
    initial_df = table(
        "upload_records", csv_upload(1, "u1", valid_csv), csv_upload(2, "u2", valid_csv)
    )
    loading.ingest_csv_uploads(workspace, initial_df)
    loading.ingest_csv_uploads(
        workspace, table("upload_records", csv_upload(3, "u2", '1,"cut'))
    )
    store = UploadStore(workspace, "csv")
    assert rows_of(store.lines(), "record_id", "account_id", "credit") == [
        (1, "0042", 0)
    ]
    assert rows_of(store.rejected(), "status", "record_text") == [
        ("MALFORMED", '1,"cut')
    ]


def test_upsert_keeps_latest_sent_record_regardless_of_merge_order(workspace, stop_at):
    store = LedgerStore(workspace)
    initial_df = table("journal_lines", *transaction(1, "5", memo="original"))
    store.add_lines(map_columns(initial_df, GENERAL_LEDGER))
    newer_df = table(
        "upload_records",
        json_upload(1, 10, "newer", sent_at=LOADED_AT + timedelta(days=1)),
        json_upload(2, 12, "added"),
    )
    older_df = table(
        "upload_records",
        json_upload(3, 10, "older"),
        json_upload(4, "10", "quoted number"),
        json_upload(5, 11, "no analysis", analysis_id=None),
    )
    with stop_at("ledger"):
        loading.merge_uploads_into_ledger(workspace, newer_df)
    assert rows_of(store.lines(), "rowid", "memo") == [
        (10, "original"),
        (11, "original"),
    ]

    for uploads_df in (newer_df, newer_df, older_df):
        merged_df = loading.merge_uploads_into_ledger(workspace, uploads_df)
        assert rows_of(merged_df, "rowid", "action", "memo") == [
            (10, "UPDATED", "newer"),
            (11, "KEPT", "original"),
            (12, "INSERTED", "added"),
        ]
    unmerged = rows_of(
        loading.unmerged_records(workspace).read(), "record_id", "status"
    )
    assert unmerged == [(4, "BAD_VALUE"), (5, "NO_ANALYSIS")]


def test_onboarding_is_idempotent(workspace):
    new_client = {
        "analysis_id": None,
        "organization_name": "New",
        "engagement_name": "Audit",
    }
    uploads_df = table(
        "upload_records",
        csv_upload(1, "u1", "1,1,2021-1-2,1000,5,", **new_client),
        json_upload(2, 2, "a weekday of the next year", **new_client),
        csv_upload(3, "u1", "3,cut", **new_client),
        csv_upload(4, "u2", "4,1,2021-1-2,1000,5,", analysis_id=None),
    )
    analysis_spec = setup.AnalysisSpec(
        "Ledger", "CHF", [(date(2021, 1, 1), date(2021, 12, 31))]
    )
    args = table("engagements", {}), table("analyses", {}), analysis_spec, [weekend()]
    first, second = (
        onboarding.set_up_and_run_new_analyses(workspace, uploads_df, *args).first()
        for _ in "12"
    )
    metrics = (
        first.line_count,
        first.rejected_records,
        first.outside_period,
        first.total_risk,
    )
    assert metrics == (2, 1, 1, 10000)
    assert (first.engagement_created, second.engagement_created) == (True, False)
    assert first.link == second.link and first.analysis_result_id in first.link
    assert setup.get_analysis_table(workspace).read().count() == 1
    assert ResultStore(workspace).runs().count() == 1
    assert rows_of(
        loading.unmerged_records(workspace).read(), "status", "record_text"
    ) == [
        ("MALFORMED", "3,cut"),
        ("NO_ENGAGEMENT", "4,1,2021-1-2,1000,5,"),
    ]
