"""Generate a small dataset of edge cases that still conform to the table schemas.

All data, including the names, addresses and malformed records, is synthetic.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import append_to_table

MAX_AMOUNT = "9999999999999999.99"
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "\\N",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    "#hash",
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    " padded ",
    "0042",
    "révisé 月末 \U0001f4b0",
    "OVERRIDE/plug",
    "unplugged errors",
    "error\nError_error",
    "\U0001d400error",
    "urgent٣",
    "long " * 3000 + "urgent",
]
DATE_TEXTS = [
    None,
    "",
    "2022-04-30",
    "2022-4-3",
    "2021-12-31",
    "2022-05-11",
    "2020-02-29",
    "2021-02-29",
    "9999-12-31",
    "0001-01-01",
    "0000-01-01",
    " 2022-04-05",
    "2022-04-05\n",
    "2022-04-05 10:00:00",
    "2022",
    "20220405",
    "4/5/2022",
    "２０２２-04-05",
    "2022-004-05",
]
COMPANIES = ["0042", "0042", "0042", "42", "7", "7", "", None]
ACCOUNTS = ["1000", "1000", "1000", "4000", "4000", "4010"]
EDGE_CASE_ACCOUNTS = ["4999", "41", "01000", " 1000", "1%", "", None, "9", "x" * 300]
ANALYSES = [f"a{number}" for number in range(8)]
EMAILS = [
    "one@audit.example",
    "two@audit.example",
    "shared@audit.example",
    "ONE@audit.example",
]

# The second timestamp falls in the America/New_York daylight saving time gap.
LOAD_TIMESTAMPS = [
    datetime(2021, 6, 1),
    datetime(2022, 3, 13, 2, 30, 0, 123456),
    datetime(2023, 1, 9),
]


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> str:
    for name, rows in generate_edge_case_tables(seed).items():
        append_to_table(data_dir, name, rows)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    lines, runs = _journal_lines(random), _runs()
    results = _result_rows(random, lines, runs)
    return {
        "journal_lines": _with_duplicates(random, lines),
        "upload_records": _with_duplicates(random, _upload_records(random, lines)),
        "vendor_entries": _with_duplicates(random, _vendor_entries(random, lines)),
        "result_rows": results,
        "revenue_results": _revenue_results(random, runs),
        "review_tasks": _review_tasks(random, results),
        "engagements": _engagements(),
        "analyses": _analyses(),
        "analysis_runs": runs,
        "account_chart": _account_chart(),
        "reviewers": [
            {"user_id": f"user{index}", "email": email}
            for index, email in enumerate([*EMAILS[:3], EMAILS[2], "", None])
        ],
        "review_requests": _review_requests(),
    }


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order with duplicates, repeating one heavily to create skew."""
    rows = rows + random.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 3)
    random.shuffle(rows)
    return rows


def _random_amount(random: Random) -> str | None:
    if random.random() < 0.25:
        return random.choice(
            [None, "0", "0.07", "-12.50", "900", "900", "100000.00", MAX_AMOUNT]
        )
    return str(Decimal(random.randint(5000, 20000)) / 100)


def _random_timestamp(random: Random, day: date) -> datetime:
    offset = timedelta(
        days=random.choice([0, 0, 1, 400]), microseconds=random.randrange(86400**2)
    )
    return (
        datetime.combine(day, datetime.min.time()) + offset + timedelta(hours=day.day)
    )


def _journal_lines(random: Random) -> list[dict]:
    lines = []
    for analysis in [*ANALYSES[:7], "unknown"]:
        accounts = ACCOUNTS * 6 + (
            EDGE_CASE_ACCOUNTS if analysis in ("a2", "a3", "unknown") else []
        )
        accounts += ["4999"] * 3 if analysis == "a1" else []
        txids = random.sample(range(-3, 150), 110 if analysis == "a0" else 25)
        for txid in [*txids, 49_999, 50_000, 2**62, None]:
            day = date(2022, 3, 25) + timedelta(
                random.choice([0, -400]) + random.randrange(75)
            )
            amount = _random_amount(random)
            load_index = random.randrange(3)
            prior_txids = [
                other_txid
                for other_txid in txids
                if txid is not None and other_txid < txid
            ]
            reverses_id = random.choice(
                [None, txid, 999, -7, *[max(prior_txids, default=None)] * 6]
            )
            for leg in range(random.choice([2, 2, 2, 3, 4])):
                load_index = random.choice([load_index] * 5 + [2])
                side, opposite_side = (
                    ("debit", "credit") if leg % 2 else ("credit", "debit")
                )
                lines.append(
                    {
                        "rowid": (len(lines) - 20)
                        * (1 if len(lines) < 300 else 10**12),
                        "analysis_id": analysis,
                        "source_id": f"s{min(load_index, 1)}",
                        "loaded_at": LOAD_TIMESTAMPS[load_index],
                        "transaction_id": txid,
                        "effective_date": random.choice(
                            [day] * 30 + [None, date(1500, 1, 31)]
                        ),
                        "posted_at": random.choice(
                            [None, *[_random_timestamp(random, day)] * 9]
                        ),
                        "company_code": random.choice(COMPANIES),
                        "account_id": random.choice(accounts),
                        "account_name": random.choice(TEXTS[:17]),
                        side: amount,
                        opposite_side: random.choice(
                            [None, "0"] * 20 + ["-" + MAX_AMOUNT]
                        ),
                        "journal": random.choice(
                            ["MANUAL", "manual", "BILLING", "", None]
                        ),
                        "entered_by": random.choice(["clerk1", "batch2", "", None]),
                        "reverses_id": reverses_id,
                        "memo": random.choice(TEXTS),
                    }
                )
    lines_to_duplicate = [line for line in lines if line["transaction_id"] in range(10)]
    for rowid, line in enumerate(reversed(lines_to_duplicate), 1000):
        lines.append(
            {**line, "rowid": rowid, "transaction_id": line["transaction_id"] + 500}
        )
    return lines


def _upload_records(random: Random, lines: list[dict]) -> list[dict]:
    base_header = (
        "rowid,transaction_id,effective_date,company_code,account_id,debit,credit,memo"
    )
    headers = [
        base_header,
        '\ufeff"Row ID",TXID,effective-date,"Company, ""Code""",accountId,DEBIT, credit ,Notiz',
        "\ufeff" + base_header,
        base_header.replace("memo", "txid"),
        base_header.replace("debit", "Soll"),
        base_header.replace("memo", '"memo'),
        "",
        None,
    ]
    records = []
    for record_id in range(600):
        line = random.choice(lines[:60])
        values = {
            "rowid": random.choice([line["rowid"], line["rowid"], 5000 + record_id]),
            "transaction_id": random.choice(
                [7] * 20 + [None, 2**63 - 1, 2**63, 1.5, "x", " 7"]
            ),
            "effective_date": random.choice(["2022-04-05"] * 40 + DATE_TEXTS),
            "company_code": random.choice([*COMPANIES * 3, 42]),
            "account_id": random.choice(ACCOUNTS * 4 + EDGE_CASE_ACCOUNTS + [1000]),
            "debit": random.choice(
                [12.5, 3, None] * 8 + [-0.01, 1.234, "n/a", 10**16, True, "1"]
            ),
            "credit": random.choice([0, None, 99.99]),
            "memo": random.choice(TEXTS),
        }
        source = random.choice([0, 0, 1, 1, 2, *range(8), *[8, 9] * 6])
        if source < len(headers):
            buffer = io.StringIO()
            quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(values.values())
            record = buffer.getvalue().removesuffix("\r\n")
        else:
            payload = {
                k: v
                for k, v in values.items()
                if v is not None or random.random() < 0.5
            }
            record = json.dumps(
                {"extra": {"rowid": "nested"}, **payload}, ensure_ascii=source == 8
            )
        malformed = [
            None,
            "",
            record[:-3],
            record + ",",
            record + '"',
            record * 2,
            f"[{record}]",
        ]
        # Restrict a0 to its chart of accounts, so that one analysis with uploads can still run.
        default_analysis = "a0" if values["account_id"] in ACCOUNTS else "a1"
        records.append(
            {
                "record_id": record_id,
                "source_id": f"u{source}",
                "organization_name": random.choice(
                    ["Org 0", "Org 1", "org 1", "New, Ltd"]
                ),
                "engagement_name": random.choice(["Audit 0", "Audit 0 ", "", None]),
                "analysis_id": random.choice(
                    [default_analysis, default_analysis, "a2", "unknown", None]
                ),
                "file_name": random.choice(
                    ["a.csv.gz", "a.CSV.GZ", "a.csv.gz.bak", "b.jsonl"]
                ),
                "file_format": "csv" if source < len(headers) else "jsonl",
                "header_line": headers[source] if source < len(headers) else None,
                "record_text": random.choice([record] * 30 + malformed),
                "sent_at": LOAD_TIMESTAMPS[1]
                + timedelta(minutes=random.choice([-31, 0, 0, 29, 30, 2000])),
            }
        )
    return records


def _vendor_entries(random: Random, lines: list[dict]) -> list[dict]:
    vendor_names = [
        None,
        "",
        "ab",
        "abc",
        "ABC",
        "abcd",
        "Northwind Paper",
        "northwind-paper",
        "物産",
        "Northwind Papers",
        "Northwind Paper Co",
        "Southwind Paper",
        "ababab",
        "baba",
    ]
    return [
        {
            "entry_id": entry_id,
            "analysis_id": random.choice(
                ["a0", "a0", "a0", "a1", "a2", "a4", "a5", "unknown"]
            ),
            "vendor_id": random.choice(
                [*["v1"] * 20, None, "", "  ", "é", *"ABCDEFGHIJKLMNOPQRS"]
            ),
            "vendor_name": random.choice(vendor_names),
            "tax_ref": random.choice([None, "", " ", f"k{random.randrange(60)}"]),
            "bank_account": random.choice([None, "", " ", f"k{random.randrange(60)}"]),
            "invoice_no": random.choice(
                [None, "", "--", "INV-01", "inv 01", "INV1", "ınv01"]
            ),
            "entry_date": random.choice(DATE_TEXTS),
            "amount": random.choice([_random_amount(random), "900", "-900"]),
            "ledger_rowid": random.choice(
                [None, -999, *[random.choice(lines)["rowid"]] * 4]
            ),
            "description": random.choice(TEXTS),
        }
        for entry_id in range(400)
    ]


def _runs() -> list[dict]:
    states_by_analysis = {
        "a0": ["COMPLETED", "COMPLETED", "COMPLETED"],
        "a1": ["COMPLETED", "COMPLETED", "FAILED"],
        "a2": ["FAILED", "RUNNING"],
        "a3": ["FAILED", "COMPLETED"],
        "a4": ["COMPLETED"],
        "a7": ["RUNNING"],
        "unknown": ["COMPLETED"],
    }
    return [
        {
            "run_seq": attempt * 100 + index,
            "analysis_result_id": f"{analysis}r{attempt}",
            "analysis_id": analysis,
            "run_state": state,
            "started_at": LOAD_TIMESTAMPS[attempt],
        }
        for index, (analysis, states) in enumerate(states_by_analysis.items())
        for attempt, state in enumerate(states)
    ]


def _random_risk(random: Random) -> int | None:
    return random.choice(
        [None, 0, 1499, 1500, 2999, 3000, 10000, *random.sample(range(9000), 5)]
    )


def _result_rows(random: Random, lines: list[dict], runs: list[dict]) -> list[dict]:
    orphan_run = {"analysis_result_id": "a6r0", "analysis_id": "a6"}
    return [
        {
            "analysis_result_id": run["analysis_result_id"],
            "logical_name": logical_name,
            "rowid": line["rowid"],
            "txid": line["transaction_id"] or 0,
            "risk": _random_risk(random),
            "effective_date": random.choice([*[line["effective_date"]] * 15, None]),
            "company_code": (
                "0042" if run["analysis_id"] == "a1" else line["company_code"]
            ),
        }
        for run in [*runs, orphan_run]
        for line in lines
        for logical_name, sample_fraction in (
            ("gl_journal_lines", 0.9),
            ("gl_journal_tx", 0.4),
        )
        if line["analysis_id"] == run["analysis_id"]
        and run["analysis_result_id"] != "a0r1"
        and random.random() < sample_fraction
    ]


def _revenue_results(random: Random, runs: list[dict]) -> list[dict]:
    date_columns = ("invoice_date", "due_date", "paid_date_local", "last_update")
    return [
        {
            "analysis_result_id": run["analysis_result_id"],
            "rowid": rowid,
            "customer_id": random.choice(
                [None, "", "007", "007", "7", " 7", *"ABCDEFGH"]
            ),
            **{name: random.choice(DATE_TEXTS) for name in date_columns},
            "amount": _random_amount(random),
            "description": random.choice(TEXTS),
            "risk": 0 if run["analysis_id"] == "a3" else _random_risk(random),
        }
        for run in runs
        for rowid in range(30)
    ]


def _review_tasks(random: Random, results: list[dict]) -> list[dict]:
    tasks = []
    for index, row in enumerate(random.choices(random.sample(results, 400), k=500)):
        created_at = random.choice(LOAD_TIMESTAMPS)
        duration = timedelta(hours=random.randint(-5, 90), microseconds=index)
        tasks.append(
            {
                "task_id": f"t{index}",
                "engagement_id": "e0",
                "analysis_id": row["analysis_result_id"].rpartition("r")[0],
                "analysis_result_id": row["analysis_result_id"],
                "transaction_id": random.choice([*[row["txid"]] * 9, -1]),
                "row_id": random.choice([*[row["rowid"]] * 5, None]),
                "status": random.choice(
                    ["OPEN", "OPEN", "CONFIRMED", "DISMISSED", "ON_HOLD"]
                ),
                "audit_areas": random.choice(
                    [None, [], [None], ["Cash", "Cash", None], ["", "x"]]
                ),
                "assigned_id": random.choice(["user0", "user1", "user5", "gone", None]),
                "created_at": created_at,
                "closed_at": random.choice([None, created_at, created_at + duration]),
            }
        )
    return tasks


def _engagements() -> list[dict]:
    return [
        {
            "engagement_id": f"e{number}",
            "engagement_name": f"Audit {number % 5}",
            "organization_id": f"o{number % 3}",
            "organization_name": f"Org {number % 2}",
        }
        for number in (0, 1, 2, 3, 4, 9, 10)
    ]


def _analyses() -> list[dict]:
    def make_period(
        period_id: str | None, start: date | None, end: date | None
    ) -> dict:
        return {"period_id": period_id, "start_date": start, "end_date": end}

    current_year = make_period("p22", date(2022, 1, 1), date(2022, 12, 31))
    prior_year = make_period("p21", date(2021, 1, 1), date(2021, 12, 31))
    period_lists = [
        [current_year, prior_year],
        None,
        [
            make_period("april", date(2022, 4, 1), date(2022, 4, 30)),
            current_year,
            current_year,
        ],
        [
            make_period("open", None, date(2022, 12, 31)),
            make_period(None, date(1, 1, 1), date(9999, 12, 31)),
        ],
        [
            None,
            make_period("backwards", date(2022, 12, 31), date(2022, 1, 1)),
            prior_year,
        ],
        [],
        [prior_year],
        [current_year],
    ]
    engagement_ids = ["e0", "e1", "e2", "e3", "e4", "e4", "unlisted", "e3"]
    return [
        {
            "analysis_id": analysis,
            "engagement_id": engagement_ids[index],
            "analysis_name": ["Ledger", None, ""][index % 3],
            "analysis_type": "VENDOR" if analysis == "a5" else "GENERAL_LEDGER",
            "source_types": {"a1": ["X", "X"], "a3": None, "a6": []}.get(
                analysis, ["X"]
            ),
            "periods": period_lists[index],
        }
        for index, analysis in enumerate(ANALYSES)
    ]


def _account_chart() -> list[dict]:
    valid_chart = [
        ("1", None, "assets", None),
        ("1000", "1", "cash", True),
        ("4", "missing", "revenue", True),
        ("40", "4", None, True),
        ("4000", "40", "sales", True),
        ("4010", "4000", "returns", True),
    ]
    invalid_chart = [
        ("1000", "4000", "cash", False),
        ("4000", "4010", None, True),
        ("4010", "1000", "returns", None),
        ("41", "4010", "other", True),
        ("9", "9", "suspense", True),
        ("1_", None, "pattern", True),
    ]
    charts = {
        **dict.fromkeys(["e0", "e1", "e4", "e9", "unlisted"], valid_chart),
        "e2": invalid_chart,
        "e3": [*invalid_chart, ("", None, "anything", True)],
    }
    fields = ("account_id", "parent_account_id", "category", "verified")
    return [
        {"engagement_id": engagement, **dict(zip(fields, entry, strict=True))}
        for engagement, entries in charts.items()
        for entry in entries
    ]


def _review_requests() -> list[dict]:
    def make_assignees(*pairs: tuple) -> list[dict]:
        return [{"company_code": code, "email": email} for code, email in pairs]

    email_one, email_two, shared_email, unknown_email = EMAILS
    base_url = "https://host.example/app/engagement/e0/analysis"
    targets = [
        (
            f"{base_url}/a1r1",
            make_assignees(("0042", email_one), ("0042", unknown_email)),
        ),
        (
            f"{base_url}/a1r1/analyze?x=/analysis/a0r0",
            make_assignees(("0042", email_two), ("0042", email_one)),
        ),
        (f"{base_url}/a1r1#top", make_assignees(("0042", email_one))),
        (
            "http://me:pw@HOST.example:8080/analysis/a1r0",
            make_assignees(("0042", ""), (None, email_one)),
        ),
        (
            f"{base_url}/a0r2",
            make_assignees(
                ("0042", email_one), ("42", shared_email), ("7", None), ("", email_two)
            ),
        ),
        (f"{base_url}/a0r0", None),
        (f"{base_url}/a1r2", [None, *make_assignees(("0042", email_one))]),
        (f"{base_url}/unknownr0", make_assignees(("0042", email_one))),
        ("https://analysis/analysis/a6r0", []),
        (f"{base_url}//analysis/a0r0", None),
        (f"{base_url}-list?next=/analysis/a0r0", None),
        (f"{base_url}/a0", None),
        (f"{base_url}/a0r0 ", None),
        ("https:///analysis/a0r0", None),
        ("ask the lead", None),
        (None, None),
    ]
    queries = [
        None,
        "{}",
        '{"risk": 3000}',
        '{"risk": {"$gte": 1500, "$lt": 3000}, "txid": {"$lt": 90}}',
        '{"company_code": ""}',
        '{"company_code": {"$gte": "4"}}',
        '{"rowid": {"$gte": -5}}',
        '{"effective_date": {"$gte": "2022-04-01", "$lt": "2022-05-01"}}',
        '{"effective_date": {"$gte": "2022-4-1"}}',
        '{"effective_date": {"$lt": "2022-02-30"}}',
        '{"risk": "3000"}',
        '{"risk": 3000.5}',
        '{"risk": null}',
        '{"risk": {}}',
        '{"risk": [0]}',
        '{"risk": {"$gte": 0, "$gt": 0}}',
        '{"risk": {"$gte": null}}',
        '{"Risk": 0}',
        '{"company_code": 7}',
        '{"risk": 0',
        '{"risk": 0} and more',
        "[]",
        "null",
        "",
    ]
    targets += [(f"{base_url}/a0r0", None)] * len(queries)
    field_lists = [
        None,
        ["risk", "nonsense", None],
        [],
        ["company_code", "effective_date"],
    ]
    return [
        {
            "request_id": request_id,
            "analysis_url": url,
            "assignees": assignees,
            "export_table": {1: "gl_balances", 2: None}.get(
                request_id, "gl_journal_tx"
            ),
            "export_query": queries[request_id % len(queries)],
            "export_fields": field_lists[request_id % len(field_lists)],
        }
        for request_id, (url, assignees) in enumerate(targets)
    ]
