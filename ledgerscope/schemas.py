"""Input table schemas and shared constants for data types, names and statuses."""

MONEY_TYPE = "decimal(18,2)"
TOTAL = "decimal(38,2)"

# Join key between a row and the run that produced it.
RESULT_ID = "analysis_result_id"

# Logical names of the result tables.
JOURNAL_LINES = "gl_journal_lines"
JOURNAL_TRANSACTIONS = "gl_journal_tx"
REVENUE_ENTRIES = "revenue_entries"
VENDOR_ENTRIES = "vendor_entries"

# Run states.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"

# Review task statuses.
OPEN = "OPEN"
CONFIRMED = "CONFIRMED"
DISMISSED = "DISMISSED"

TABLES = {
    "journal_lines": f"""
        rowid bigint, analysis_id string, source_id string, loaded_at timestamp_ntz,
        transaction_id bigint, effective_date date, posted_at timestamp_ntz,
        company_code string, account_id string, account_name string,
        debit {MONEY_TYPE}, credit {MONEY_TYPE},
        journal string, entered_by string, reverses_id bigint, memo string""",
    "upload_records": """
        record_id bigint, source_id string, organization_name string, engagement_name string,
        analysis_id string, file_name string, file_format string, header_line string,
        record_text string, sent_at timestamp_ntz""",
    "vendor_entries": f"""
        entry_id bigint, analysis_id string, vendor_id string, vendor_name string,
        tax_ref string, bank_account string, invoice_no string, entry_date string,
        amount {MONEY_TYPE}, ledger_rowid bigint, description string""",
    "result_rows": """
        analysis_result_id string, logical_name string, rowid bigint, txid bigint, risk int,
        effective_date date, company_code string""",
    "revenue_results": f"""
        analysis_result_id string, rowid bigint, customer_id string, invoice_date string,
        due_date string, paid_date_local string, last_update string, amount {MONEY_TYPE},
        description string, risk int""",
    "review_tasks": """
        task_id string, engagement_id string, analysis_id string, analysis_result_id string,
        transaction_id bigint, row_id bigint, task_type string, status string,
        audit_areas array<string>, assigned_id string,
        created_at timestamp_ntz, closed_at timestamp_ntz""",
    "engagements": """
        engagement_id string, engagement_name string, organization_id string,
        organization_name string, external_client_code string,
        manager_user_ids array<string>, engagement_lead_id string""",
    "analyses": """
        analysis_id string, engagement_id string, analysis_name string, analysis_type string,
        source_types array<string>, currency_code string,
        periods array<struct<period_id string, start_date date, end_date date>>,
        created_at timestamp_ntz""",
    "analysis_runs": """
        run_seq bigint, analysis_result_id string, analysis_id string, run_state string,
        started_at timestamp_ntz""",
    "account_chart": """
        engagement_id string, account_id string, account_name string,
        parent_account_id string, category string, verified boolean""",
    "reviewers": "user_id string, email string, display_name string",
    "review_requests": """
        request_id bigint, analysis_url string,
        assignees array<struct<company_code string, email string>>,
        export_table string, export_query string, export_fields array<string>""",
}
