"""Tests that values are parsed losslessly or rejected with a reason. All records are synthetic."""

from decimal import Decimal

from ledgerscope.operators.columns import LEDGER_FILE, map_columns
from ledgerscope.operators.uploads import parse_json_records
from tests.builders import create_df
from tests.compare import rows_of


def test_map_columns_rejects_lossy_numeric_casts():
    schema = """rowid double, txid decimal(9,1), effective_date string, account_id string,
        debit double, credit decimal(9,3)"""
    rows = [
        (1.9, "7.5", "2022-1-1", "1", 1.239, "0.004"),
        (2.0, "7.0", "2022-1-1", "1", 0.1, "1.250"),
    ]
    mapped_df = map_columns(create_df(schema, rows), LEDGER_FILE)
    for result_df in (mapped_df, map_columns(mapped_df, LEDGER_FILE)):
        assert rows_of(result_df, "rowid", "debit", "credit", "unreadable_fields") == [
            (None, None, None, "rowid,transaction_id,debit,credit"),
            (2, Decimal("0.10"), Decimal("1.25"), None),
        ]


def test_json_amounts_are_exact_and_unknown_keys_are_ignored():
    prefix = '{"rowid": 1, "transaction_id": 2, "effective_date": "2022-1-1", "account_id": "-7"'
    cases = {
        ', "meta": {"k": 1, "k": 2}, "x": 1, "x": 2}': ("OK", 0),
        ', "debit": 1.23456789012345678e15}': ("OK", "1234567890123456.78"),
        ', "memo": "\\"debit\\": 5", "debit": 7e0}': ("OK", "7"),
        ', "old": {"debit": 3e0}, "debit": -1250E-3}': ("OK", "-1.25"),
        ', "debit": 0e99999999999}': ("OK", 0),
        ', "debit": 1.0000000000000000001e0}': ("BAD_VALUE", None),
        ', "debit": 1e-999999999}': ("BAD_VALUE", None),
        ', "debit": 1, "debit": 2}': ("MALFORMED", None),
        ', "x": NaN}': ("MALFORMED", None),
        ", 'x': 1}": ("MALFORMED", None),
        "} x": ("MALFORMED", None),
        "},{}": ("MALFORMED", None),
        "}]": ("MALFORMED", None),
    }
    raw_df = create_df(
        "id int, record_text string", enumerate(prefix + suffix for suffix in cases)
    )
    actual = rows_of(parse_json_records(raw_df), "id", "status", "debit")
    expected = [(status, debit and Decimal(debit)) for status, debit in cases.values()]
    assert [row[1:] for row in actual] == expected
