"""Edge case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit, parse_json

from ledgerscope.functions import dates, links, money, records, risk
from ledgerscope.functions.ids import entity_id
from ledgerscope.schemas import MONEY_TYPE
from tests.builders import evaluate, create_df


def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
    results = evaluate(column_fn(col("value")), cases, data_type)
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_date_rejects_invalid_dates_and_extra_characters():
    valid = {
        "2021-01-05": date(2021, 1, 5),
        "2021-1-5": date(2021, 1, 5),
        "9999-12-31": date.max,
    }
    invalid = [
        "2021-02-30",
        "01/05/2021",
        "20210105",
        "2021",
        "2021-01-05 10:00:00",
        " 2021-01-05",
    ]
    assert_cases(
        dates.parse_date,
        valid | dict.fromkeys([*invalid, "2021-01-05\n", "0000-01-01", "", None]),
    )


def test_weekend_month_end_and_night_predicates():
    assert_cases(
        dates.is_weekend,
        {date(2022, 4, day): day in (2, 3) for day in range(1, 8)},
        "date",
    )
    assert_cases(
        dates.is_month_end,
        {date(2020, 2, day): day >= 27 for day in range(25, 30)},
        "date",
    )
    times = {(21, 59): False, (22, 0): True, (5, 59): True, (6, 0): False}
    timestamps = {
        datetime(2022, 1, 1, *time): is_night for time, is_night in times.items()
    }
    assert_cases(dates.is_night, timestamps, "timestamp_ntz")


def test_timestamp_arithmetic_ignores_daylight_saving():
    dst_gap_ts = datetime(2022, 3, 13, 2, 30)
    assert_cases(
        dates.hour_start, {dst_gap_ts: datetime(2022, 3, 13, 2)}, "timestamp_ntz"
    )
    midnight = lit("2022-03-13").cast("timestamp_ntz")
    assert_cases(
        lambda end: dates.hours_between(midnight, end),
        {dst_gap_ts: 2.5},
        "timestamp_ntz",
    )


def test_parse_money_does_not_round_or_trim():
    valid = {
        text: Decimal(text) for text in ("12", "-0.07", "1.230", "9999999999999999.99")
    }
    invalid = ["1.234", "1e2", " 1", "1,000", "n/a", "", ".", "10000000000000000"]
    assert_cases(money.parse_money, valid | dict.fromkeys(invalid))


def test_first_digit_skips_leading_zeros():
    cases = {"0.07": 7, "9999999999999999.99": 9, "100": 1, "0": None, None: None}
    assert_cases(
        lambda amount: money.first_digit(money.to_cents(amount)), cases, MONEY_TYPE
    )


def test_risk_percent_and_band_boundaries():
    assert_cases(
        risk.risk_percent,
        {3000: Decimal("30.00"), 1: Decimal("0.01"), None: None},
        "int",
    )
    bands = {1499: "LOW", 1500: "MEDIUM", 2999: "MEDIUM", 3000: "HIGH", None: None}
    assert_cases(risk.risk_band, bands, "int")


def test_result_id_is_extracted_from_url_path_only():
    assert_cases(
        links.linked_result_id,
        {
            "https://h.example/app/analysis/r1/analyze?back=/analysis/r2#/analysis/r3": "r1",
            "https://h.example/analysis/a%20b": "a%20b",
            "https://h.example/analysis-list/r1": None,
            "https://h.example/analysis": None,
            "https://h.example/analysis//analysis/r1": None,
            "https://h.example?x=/analysis/r1": None,
            "https://analysis/r1": None,
            "see https://h.example/analysis/r1": None,
            None: None,
        },
    )


def test_link_host_excludes_user_and_port():
    hosts = {"http://me@H.Example:80/x": "h.example", "https://[::1]:80": "[::1]"}
    assert_cases(
        links.link_host,
        hosts | dict.fromkeys(["https:///x", "ftp://h", "https://h/a b"]),
    )


def test_build_link_round_trips_result_id():
    schema = "organization_id string, engagement_id string, analysis_result_id string"
    link = links.build_link("risk_overview", "https://eu.example/")
    row = (
        create_df(schema, [("o", "e", "r")])
        .select(link, links.linked_result_id(link))
        .first()
    )
    path = "/app/organization/o/engagement/e/analysis/r/analyze/risk-overview?"
    assert tuple(row) == (f"https://eu.example{path}", "r")


def test_entity_ids_do_not_collide_for_similar_keys():
    keys_df = create_df(
        "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    ids = [
        row[0]
        for row in keys_df.select(entity_id("task", col("a"), col("b"))).collect()
    ]
    assert len(set(ids)) == 4
    assert all(len(bytes.fromhex(value)) == 12 for value in ids)


def test_csv_fields_returns_null_for_malformed_quoting():
    cases = {'a,"b,""c""",': ["a", 'b,"c"', ""], "": [""], '"a\nb"': ["a\nb"]}
    assert_cases(
        records.csv_fields,
        cases | dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', "a\nb", None]),
    )


def test_long_csv_field_does_not_cause_stack_overflow():
    assert_cases(records.csv_fields, {'"' + 'a""' * 100_000 + '"': ['a"' * 100_000]})


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a,"\r\n é\\'), min_size=1, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_csv_fields_round_trips_csv_writer_output(rows):
    def serialize_row(row: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    assert_cases(records.csv_fields, {serialize_row(row): row for row in rows})


def test_json_object_requires_exactly_one_valid_object():
    invalid = [
        '{"a":1} x',
        "{}{}",
        "{},{}",
        '{"a":1}]',
        "{},0]",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        "",
    ]
    cases = dict.fromkeys(["{}", ' {"a":[1]}\n'], True) | dict.fromkeys(
        [*invalid, None], False
    )
    assert_cases(lambda text: records.json_object(text).isNotNull(), cases)


def test_json_value_does_not_coerce_types():
    def make_parser(data_type: str):
        return lambda text: records.json_value(parse_json(text), data_type, text)

    assert_cases(
        make_parser("bigint"),
        {"7": 7, "7.0": None, '"7"': None, "true": None, str(2**63): None},
    )
    assert_cases(make_parser("string"), {'"007"': "007", "7": None, "{}": None})
    amounts = {
        text: Decimal(text)
        for text in ("100.00", "1e2", "1.5E-1", "9999999999999999.99")
    }
    assert_cases(
        make_parser(MONEY_TYPE),
        amounts | dict.fromkeys(["1.234", "1e-30", "1e16", '"1"', "true"]),
    )
