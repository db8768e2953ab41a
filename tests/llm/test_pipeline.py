"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

import pytest

import corpus_pipeline
from ledgerscope.llm.tables import TABLES, read_table
from ledgerscope.scale.scratch import materialize
from tests.builders import create_df
from tests.compare import sorted_column_values, rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    replace_words,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).replace(" ", "### ") for doc_id in range(40, 50)
}
INJECTED_DOCS = {
    100: None,
    101: generate_text(101, 150).replace(" ", "### "),
    102: CLEAN_DOCS[0],
    103: replace_words(CLEAN_DOCS[1], 1, 1),
    104: f"{generate_text(104, 90)} {generate_text(2, 60)}",
    105: generate_text(3, 70),
    106: f"{generate_text(106, 90)} {replace_words(BENCHMARK_ITEM, 2, 1)}",
    107: generate_text(107, 20_000),
    None: generate_text(108, 150),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            [
                *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
                (5, CLEAN_DOCS[5]),
            ]
        ),
        "labels": create_df(
            TABLES["labels"],
            [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        ),
        "benchmark": create_df(TABLES["benchmark"], [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_cleans_expected_documents_and_preserves_schema(spark, data_dir):
    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        dropped_df = input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids_by_stage[name] = sorted_column_values(dropped_df, "doc_id")
    assert dropped_ids_by_stage == {
        "quality_classifier": [*LOW_QUALITY_DOCS, 100, 101],
        "near_dedup": [5, 102, 103],
        "substring_dedup": [105],
        "benchmark_decontamination": [106],
    }
    deduped_text = generate_text(104, 90)
    assert rows_of(docs.filter("doc_id = 104"), "text", "n_chars") == [
        (deduped_text, len(deduped_text))
    ]
    assert dict(rows_of(docs.filter("doc_id < 100"), "doc_id", "text")) == CLEAN_DOCS


@pytest.mark.parametrize(
    ("stage", "unwanted"),
    [(corpus_pipeline.filter_quality, 101), (corpus_pipeline.decontaminate, 106)],
)
def test_keeps_clean_document_sharing_id_with_dropped_document(
    spark, data_dir, stage, unwanted
):
    clean_rows = [(None, CLEAN_DOCS[1]), (7, CLEAN_DOCS[7]), (7, CLEAN_DOCS[7])]
    docs = documents(
        [*clean_rows, (None, INJECTED_DOCS[unwanted]), (7, INJECTED_DOCS[unwanted])]
    )
    assert rows_of(stage(spark, docs, data_dir), "doc_id", "text") == clean_rows


def test_pipeline_writes_sequences_for_retained_documents(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path)])
    layout, sequences = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("layout", "sequences")
    )
    assert sorted_column_values(layout.filter("piece = 0"), "doc_id") == [
        None,
        *CLEAN_DOCS,
        104,
        107,
    ]
    assert sum(map(len, sorted_column_values(sequences, "ids"))) == sum(
        sorted_column_values(layout, "length")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents([]), data_dir).isEmpty(), name
