"""Token counts for every prefix of a text, and token budget expressions built on them.

``add_prefix_token_counts`` computes the counts once. The other functions read them with native
Spark expressions, so persisted counts can be reused for any budget without a tokenizer.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    least,
    lit,
    pmod,
    reverse,
    size,
    transform,
)

from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.tokenizing import BLOCK_BYTES, SharedTokenizer, worker_encoder

PREFIX_TOKENS_COLUMN = "prefix_tokens"


def add_prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, whose n-th entry is the token count of the first n characters.

    Each count matches tokenizing that prefix on its own, even if it ends mid-word. Counts are not
    monotonic, because an extra character can complete a longer token.

    Rows are counted independently, without deduplication or truncation. A null or empty text gets
    an empty array. Other columns are preserved, but an existing ``prefix_tokens`` is overwritten.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def count_prefix_tokens(texts: pa.StringArray) -> pa.ListArray:
        return worker_encoder(tokenizer).prefix_counts(texts)

    counts = map_blocks(
        count_prefix_tokens, "array<int>", "text", block_bytes=BLOCK_BYTES // 2
    )
    return docs.withColumn(PREFIX_TOKENS_COLUMN, counts)


def total_tokens() -> Column:
    """Return the token count of the whole text."""
    return tokens_in_prefix(size(PREFIX_TOKENS_COLUMN))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, capped at the text length."""
    count = get(
        PREFIX_TOKENS_COLUMN,
        least(lit(num_chars), size(PREFIX_TOKENS_COLUMN)).cast("int") - 1,
    )
    return coalesce(count, lit(0)).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    within_budget = transform(PREFIX_TOKENS_COLUMN, lambda count: count <= budget)
    position_from_end = array_position(reverse(within_budget), True)
    # array_position returns 0 if no prefix is within budget, which pmod maps to a length of 0.
    return pmod(-position_from_end, size(PREFIX_TOKENS_COLUMN) + 1)


def truncated_text(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return col("text").substr(lit(1), max_prefix_length(budget).cast("int"))
