"""Composite keys for documents with null or duplicate ids.

Operators that only pass ``doc_id`` through can be given a composite key instead, so that results
join back only to the text that produced them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def with_composite_ids(docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with a non-null composite key of the original id and the text hash."""
    return docs.withColumn(
        "doc_id", struct("doc_id", xxhash64("text").alias("version"))
    )


def restore_doc_ids(df: DataFrame) -> DataFrame:
    """Restore the original ``doc_id`` replaced by ``with_composite_ids``."""
    return df.withColumn("doc_id", col("doc_id")["doc_id"])
