"""Tests for reading and writing CSV files and catalog tables."""

import csv
import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerscope.operators.columns import LEDGER_FILE, flag_columns
from ledgerscope.sources import catalog
from ledgerscope.sources.csv_files import (
    export_table,
    ingest_source,
    read_csv,
    write_csv,
    write_csv_single,
)
from ledgerscope.sources.files import Folder, list_source_files
from tests.awkward_data import TEXTS
from tests.builders import create_df, settings
from tests.compare import sorted_column_values, rows_of


@pytest.fixture
def texts():
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 123456)
    rows = [
        (text, row_id, timestamp, "-0.10", text) for row_id, text in enumerate(TEXTS)
    ]
    return create_df(
        "first string, id int, at timestamp_ntz, amount decimal(18,2), last string",
        rows,
    )


def test_csv_round_trip_preserves_values(spark, texts, tmp_path):
    write_csv(texts, tmp_path)
    assert rows_of(
        read_csv(spark, tmp_path, texts.schema, keep_empty_text=True)
    ) == rows_of(texts)
    assert "" not in sorted_column_values(
        read_csv(spark, tmp_path, texts.schema), "last"
    )


def test_write_csv_replaces_previous_export_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    write_csv(spark.range(5), tmp_path)
    write_csv(spark.range(2), tmp_path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_csv(spark.range(9).selectExpr("1 div (id - 8) AS id"), tmp_path)
    assert sorted_column_values(read_csv(spark, tmp_path), "id") == [0, 1]
    assert (tmp_path / "notes.txt").exists()
    assert len(list(tmp_path.glob("_replaced-*"))) == 1


def test_spark_csv_reader_returns_no_duplicates_after_repeated_export(spark, tmp_path):
    for _ in range(2):
        write_csv(
            spark.range(2).selectExpr("id", "id AS part"), tmp_path, folder_per="part"
        )
    assert spark.read.csv(str(tmp_path), header=True).count() == 2


def test_single_file_export_uses_filesystem_concat_when_supported(
    texts, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "_copy_together")
    concat_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with settings(concat_fs_conf):
        path = write_csv_single(texts.repartition(3), tmp_path, "upload.csv.gz")
    with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
        assert len(list(csv.reader(file))) == 1 + len(TEXTS)


def test_single_file_export_is_standard_csv_with_one_header(spark, texts, tmp_path):
    for df in (texts.limit(1), texts.repartition(4)):
        path = write_csv_single(df, tmp_path, "upload.csv.gz")
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["upload.csv.gz"]
    with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == texts.columns
    assert sorted(record[0] for record in records) == sorted(
        text or "" for text in TEXTS
    )
    assert rows_of(
        read_csv(spark, path, texts.schema, keep_empty_text=True)
    ) == rows_of(texts)


def test_empty_dataframe_produces_header_only_file(texts, tmp_path):
    path = write_csv_single(
        texts.filter("id < 0"), tmp_path, "empty.csv", compression="none"
    )
    assert Path(path).read_text() == "first,id,at,amount,last\n"


def test_schema_inference_can_be_disabled(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,day,note\n0042,2021-01-05,NA\n")
    assert rows_of(read_csv(spark, tmp_path)) == [(42, date(2021, 1, 5), "NA")]
    assert rows_of(read_csv(spark, tmp_path, infer_types=False)) == [
        ("0042", "2021-01-05", "NA")
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("debit,credit\n1,0\n")
    (tmp_path / "two.csv").write_text("credit,debit\n1,0\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path, infer_types=False).collect()


def test_gzip_ingest_maps_columns_casts_types_and_adds_source_metadata(spark, tmp_path):
    content = (
        "\N{BYTE ORDER MARK}Row ID,TXID,Belegdatum,Account.ID,Debit,Credit,Batch\n"
        "1,7,2021-1-5,0042,1.50,,b1\n"
        "2,7,soon,0042,n/a,0,b1\n"
    )
    (tmp_path / "ledger.csv.gz").write_bytes(gzip.compress(content.encode()))
    overrides = {"effective_date": "Belegdatum"}
    lines_df = ingest_source(spark, tmp_path, LEDGER_FILE, "s1", "p1", overrides)
    columns = ("rowid", "effective_date", "account_id", "debit", "unreadable_fields")
    assert rows_of(lines_df, *columns) == [
        (1, date(2021, 1, 5), "0042", Decimal("1.50"), None),
        (2, None, "0042", None, "effective_date,debit"),
    ]
    source_metadata = rows_of(lines_df, "source_id", "period_id", "file_name", "Batch")
    assert source_metadata == [("s1", "p1", "ledger.csv.gz", "b1")] * 2


def test_files_are_listed_by_suffix(spark, tmp_path):
    (tmp_path / "2022").mkdir()
    for name in ("a.csv.gz", "2022/b.csv.gz", "a.csv.gz.bak"):
        (tmp_path / name).write_text("abc")
    files_df = list_source_files(spark, str(tmp_path), "*.csv.gz")
    assert rows_of(files_df, "file_name", "size_bytes") == [
        ("a.csv.gz", 3),
        ("b.csv.gz", 3),
    ]


def test_export_can_filter_on_excluded_column(tmp_path):
    df = flag_columns(
        create_df("id int, secret int", [(1, 10), (2, 20)]), filter_only=["secret"]
    )
    assert rows_of(export_table(df, tmp_path, {"secret": 20})) == [(2,)]


def test_save_table_overwrites_existing_table(spark):
    table_name = f"{catalog.temporary_schema(spark)}.select"
    catalog.save_table(spark.range(5), table_name)
    catalog.save_table(spark.range(2), table_name, "orc")
    assert sorted_column_values(catalog.scan_table(spark, table_name), "id") == [0, 1]


def test_sql_extract_binds_parameters_to_prevent_injection(spark):
    payload = "x' OR '1' = '1"
    assert rows_of(catalog.sql_extract(spark, "SELECT :text", {"text": payload})) == [
        (payload,)
    ]
