"""Tests for reading corpus dataset tables."""

import pytest

from ledgerscope.llm.tables import read_corpus
from tests.compare import executed_plan, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.mark.parametrize("files", [1, 3])
def test_read_corpus_repartitions_only_single_file_input(spark, tmp_path, files):
    docs = documents([*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")])
    docs.repartition(files).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_df = read_corpus(spark, str(tmp_path))
    assert rows_of(corpus_df) == rows_of(docs)
    assert ("Exchange" in executed_plan(corpus_df)) == (files == 1)
