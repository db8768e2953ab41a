"""Tests for the command-line interface."""

import gzip
import json

import pytest
from pyspark.sql.functions import col

from ledgerscope.cli import main
from ledgerscope.schemas import JOURNAL_LINES
from ledgerscope.sources.catalog import register_table, temporary_schema
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from tests.awkward_data import EMAILS
from tests.builders import csv_upload, append_to_table
from tests.compare import sorted_column_values, rows_of


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "The trial balance of each analysis" in capsys.readouterr().out


def test_query_saves_result_as_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "filter_risk",
            "--data",
            awkward_dir,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).agg({"risk": "min"}).first()[0]
        == 3000
    )


def test_extract_writes_to_fixed_filename(spark, awkward_dir, tmp_path):
    ledger_table = register_table(
        spark, awkward_dir, "journal_lines", temporary_schema(spark)
    )
    main(
        [
            "extract",
            "--input-table",
            ledger_table,
            "--bound",
            "0",
            "--output",
            str(tmp_path),
        ]
    )
    assert gzip.decompress((tmp_path / "upload.csv.gz").read_bytes()).startswith(
        b"rowid,"
    )


def test_publish_and_assign_tasks_use_first_run_results(
    spark, awkward_dir, workspace, tmp_path
):
    common_args = ["--data", awkward_dir, "--workspace", workspace.root]
    main(["first-run", *common_args, "--save-to", str(tmp_path / "runs")])
    run = (
        spark.read.parquet(str(tmp_path / "runs")).filter("analysis_id = 'a0'").first()
    )

    output_table = f"{temporary_schema(spark)}.risky"
    output_args = ["--output", str(tmp_path / "export"), "--output-table", output_table]
    main(
        [
            "publish-transactions",
            *common_args,
            "--own-results",
            *output_args,
            "--risk-floor",
            "0",
        ]
    )
    run_filter = col("analysis_result_id") == run.analysis_result_id
    assert spark.table(output_table).filter(run_filter).count() == run.transactions

    routing_args = ["--link", run.link, "--rules", json.dumps({"0042": EMAILS[0]})]
    filter_json = json.dumps(
        {"company_code": "0042", "effective_date": {"$gte": "2022-04-01"}}
    )
    main(
        [
            "assign-tasks",
            *common_args,
            "--own-results",
            *routing_args,
            "--filter",
            filter_json,
        ]
    )
    assert set(
        sorted_column_values(
            TaskStore(workspace).tasks().filter(run_filter), "assigned_id"
        )
    ) == {"user0"}


def test_merges_files_and_uploads_into_one_ledger_and_applies_settings(
    workspace, tmp_path
):
    # The ledger file and uploads are synthetic test data.
    new_client = {"analysis_id": None, "engagement_name": "New"}
    tables = {
        "analyses": [{}],
        "engagements": [{}],
        "account_chart": [{"account_id": "1000"}],
        "upload_records": [
            csv_upload(1, "u1", "2,2,2022-4-16,1000,5,"),
            csv_upload(2, "u2", "3,3,2022-4-13,1000,5,", **new_client),
        ],
    }
    for name, rows in tables.items():
        append_to_table(tmp_path, name, rows)
    ledger_path = tmp_path / "ledger.csv"
    ledger_path.write_text(
        "rowid,txid,effective_date,account_id,debit,credit\n1,1,2022-4-13,1000,5,\n"
    )
    common_args = ["--data", str(tmp_path), "--workspace", workspace.root]
    main(
        [
            "configure",
            *common_args,
            "--analysis-id",
            "a1",
            "--settings",
            '[{"kind": "weekend"}]',
        ]
    )
    main(
        ["add-file", *common_args, "--analysis-id", "a1", "--ledger", str(ledger_path)]
    )
    main(["merge", *common_args])
    main(["upload", *common_args, "--run-key", "monday"])
    main(["rescore", "--workspace", workspace.root])
    period_args = ["--period", "2022-01-01", "2022-12-31"]
    main(
        [
            "onboard",
            *common_args,
            *period_args,
            "--settings",
            '[{"kind": "round_amount"}]',
        ]
    )
    result_store = ResultStore(workspace)
    risks = rows_of(result_store.scan_result(JOURNAL_LINES), "rowid", "risk")
    assert (risks, result_store.runs().count()) == ([(1, 0), (2, 10000), (3, 10000)], 3)


def test_validation_error_exits_with_message_instead_of_traceback(
    awkward_dir, workspace, tmp_path
):
    (tmp_path / "ledger.csv").write_text("analysis_id,source_id\na1,s1\n")
    options = {
        "--data": awkward_dir,
        "--workspace": workspace.root,
        "--ledger": str(tmp_path / "ledger.csv"),
        "--output": str(tmp_path / "out"),
    }
    with pytest.raises(SystemExit, match="No column for rowid"):
        main(["risky-transactions", *sum(options.items(), ())])
