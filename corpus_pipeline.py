"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the previous stage's output, which is materialized as Parquet in between. All
stages except the last preserve the input columns, including extra ones, and return an empty result
for empty input. ``sf_dir`` is the directory containing the documents, labels and benchmark tables.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from ledgerscope.llm.decontamination import drop_contaminated
from ledgerscope.llm.document_classifier import train_classifier
from ledgerscope.llm.near_duplicates import drop_near_duplicates
from ledgerscope.llm.packing import build_sequences, pack_documents
from ledgerscope.llm.quality_classifier import drop_low_quality
from ledgerscope.llm.repeated_passages import remove_repeated_passages
from ledgerscope.llm.tables import PACKING_TOKENIZER, document_site_columns, read_table
from ledgerscope.llm.tokenizing import tokenizer_path
from ledgerscope.scale.scratch import keeps_only_result
from ledgerscope.session import build_session
from ledgerscope.sources.dataset import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic, null and empty documents using a classifier trained on the dataset labels.

    Rows with the same id and text are kept or dropped together. All other rows, with or without an
    id, are classified independently.
    """
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(
        docs, train_classifier(train_docs, labels), **document_site_columns()
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Null and empty texts form a single cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that also occur in a document with a smaller id, and update ``n_chars``.

    Documents that become empty are dropped. Null and empty input texts and rows with a null id
    pass through unchanged. Duplicate rows have the same passages removed.
    """
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed_spans") == 0
    length = when(is_unchanged, col("row.n_chars")).otherwise(F.length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", length)
    remaining = cleaned.filter(is_unchanged | (col("text") != ""))
    return remaining.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited.

    Null and empty texts are kept. Each row's text is checked independently, even if its id is null.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per document chunk.

    Every row is packed, including duplicates. A null or empty text yields only the end token.
    """
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the dataset's documents."""
    return _apply_stages(STAGES, read_table(spark, sf_dir, "documents"), sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, and save the cleaned documents, their layout and the token sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the results")
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    docs = _apply_stages(
        STAGES[:-1], read_table(spark, args.dataset, "documents"), args.dataset
    )
    layout = _apply_stages(STAGES[-1:], docs, args.dataset)
    sequences = build_sequences(docs, layout, tokenizer_path(PACKING_TOKENIZER))
    for name, df in {
        "documents": docs,
        "layout": layout,
        "sequences": sequences,
    }.items():
        df.write.parquet(table_path(args.output, name))


def _apply_stages(
    stages: list[tuple[str, Callable]], docs: DataFrame, sf_dir: str
) -> DataFrame:
    for _, stage in stages:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@keeps_only_result
def _run_stage(docs: DataFrame, stage: Callable, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    main()
