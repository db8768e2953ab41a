"""Parquet stores that persist ledgers, results, tasks and reports in a workspace between runs."""
