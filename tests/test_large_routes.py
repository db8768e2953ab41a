"""End-to-end tests that jobs return the same rows on the code paths used for large datasets."""

from concurrent.futures import ThreadPoolExecutor

from ledgerscope.queries import discover_queries
from ledgerscope.scale import joins
from ledgerscope.sql import sql_for
from tests.builders import settings
from tests.compare import assert_matches_sql

JOBS = """ledger_to_risky_transactions first_analysis_run append_and_rerun_analysis
    upload_and_rerun_analysis rerun_with_stored_settings set_up_and_run_new_analyses
    vendor_subledger_to_results_table assign_review_tasks score_then_assign_tasks
    stream_refresh_analysis""".split()


def test_jobs_match_sql_without_broadcasts_or_id_lists(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_LISTED_VALUES", 1)

    def compare_with_sql(name: str) -> int:
        query = discover_queries()[name]
        return assert_matches_sql(
            query(spark, awkward_dir), sql_for(query), awkward_dir
        )

    with settings({"spark.sql.shuffle.partitions": 2}), ThreadPoolExecutor(5) as pool:
        assert all(list(pool.map(compare_with_sql, JOBS)))
