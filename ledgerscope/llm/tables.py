"""Table schemas and readers for a corpus dataset, and the settings used by the built-in jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerscope.sources.dataset import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Typical size of a Parquet row group, the smallest unit that a task reads.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table for compute-heavy processing.

    A single small file would be processed by one task, so it is repartitioned across the cores.
    Any other table keeps its input partitioning and is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes > _ROW_GROUP_BYTES or len(df.inputFiles()) != 1:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def document_site_columns() -> dict[str, Column]:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return {"host": col("source"), "path": col("lang")}
