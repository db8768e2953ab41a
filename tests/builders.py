"""Test data builders. Each row only needs to specify the fields relevant to its test."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerscope.schemas import TABLES

LOADED_AT = datetime(2022, 7, 1, 2, 0)
WEDNESDAY = date(2022, 4, 13)

DEFAULTS = {
    "journal_lines": {
        "analysis_id": "a1",
        "source_id": "s1",
        "loaded_at": LOADED_AT,
        "effective_date": WEDNESDAY,
        "company_code": "0042",
    },
    "upload_records": {
        "source_id": "u1",
        "organization_name": "Org",
        "analysis_id": "a1",
        "file_name": "ledger",
        "sent_at": LOADED_AT,
    },
    "vendor_entries": {"analysis_id": "a1", "entry_date": "2022-04-13"},
    "result_rows": {
        "analysis_result_id": "r1",
        "logical_name": "gl_journal_lines",
        "txid": 1,
        "effective_date": WEDNESDAY,
        "company_code": "0042",
    },
    "revenue_results": {"analysis_result_id": "r1"},
    "review_tasks": {
        "engagement_id": "e1",
        "analysis_id": "a1",
        "analysis_result_id": "r1",
        "transaction_id": 1,
        "task_type": "ENTRY",
        "status": "OPEN",
        "created_at": LOADED_AT,
    },
    "engagements": {
        "engagement_id": "e1",
        "engagement_name": "Audit",
        "organization_id": "o1",
        "organization_name": "Org",
        "engagement_lead_id": "u1",
    },
    "analyses": {
        "analysis_id": "a1",
        "engagement_id": "e1",
        "analysis_type": "GENERAL_LEDGER",
        "source_types": ["JOURNAL"],
        "currency_code": "EUR",
        "created_at": datetime(2022, 1, 5),
    },
    "analysis_runs": {
        "run_seq": 1,
        "analysis_result_id": "r1",
        "analysis_id": "a1",
        "run_state": "COMPLETED",
        "started_at": LOADED_AT,
    },
    "account_chart": {"engagement_id": "e1", "category": "cash", "verified": True},
    "reviewers": {},
    "review_requests": {
        "request_id": 1,
        "analysis_url": "https://host.example/analysis/r1",
    },
}


def arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a Spark DDL schema. Decimals may be given as strings or ints."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            k: Decimal(v) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, arrow_schema)


def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    data = arrow_table(
        schema, [dict(zip(struct.names, row, strict=True)) for row in rows]
    )
    return SparkSession.active().createDataFrame(data, struct)


def table(name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame for the named table, filling omitted fields with defaults."""
    data = arrow_table(TABLES[name], [{**DEFAULTS[name], **row} for row in rows])
    return SparkSession.active().createDataFrame(data, StructType.fromDDL(TABLES[name]))


def append_to_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to the named table as a new Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    data = arrow_table(TABLES[name], [{**DEFAULTS[name], **row} for row in rows])
    pq.write_table(data, table_dir / f"{uuid4().hex}.parquet")


def transaction(number: int, amount: str, **fields) -> list[dict]:
    """Build balanced debit and credit lines with rowids ``number * 10`` and ``number * 10 + 1``."""
    common_fields = {"transaction_id": number, **fields}
    return [
        {"rowid": number * 10, "account_id": "1000", "debit": amount, **common_fields},
        {
            "rowid": number * 10 + 1,
            "account_id": "4000",
            "credit": amount,
            **common_fields,
        },
    ]


def csv_upload(record_id: int, source_id: str, record: str, **fields) -> dict:
    """Build a CSV upload record whose header lists the six required fields."""
    return {
        "record_id": record_id,
        "source_id": source_id,
        "file_format": "csv",
        "header_line": "rowid,txid,effective_date,account_id,debit,credit",
        "record_text": record,
        **fields,
    }


def json_upload(record_id: int, rowid: object, memo: str, **fields) -> dict:
    """Build a JSON upload record without an amount."""
    payload = {
        "rowid": rowid,
        "transaction_id": 1,
        "effective_date": "2022-4-5",
        "account_id": "1",
    }
    text = json.dumps({**payload, "memo": memo})
    return {
        "record_id": record_id,
        "file_format": "jsonl",
        "record_text": text,
        **fields,
    }


def evaluate(expression: Column, values: Iterable, data_type: str = "string") -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = create_df(f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


@contextmanager
def settings(changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name, None) for name in changes}
    for name, value in changes.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
