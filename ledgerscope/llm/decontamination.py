"""Benchmark decontamination using fuzzy matching that tolerates word-level edits.

Item-sized windows of each text are embedded from edit distance into Hamming space, looked up in a
bit-sampling LSH index of the benchmark items, and verified by exact edit distance. The index is
broadcast to the executors, so the search scans the corpus without shuffling it.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, octet_length

from ledgerscope.llm.benchmark_index import BenchmarkIndex
from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.identity import with_composite_ids, restore_doc_ids
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.ordered import running_totals
from ledgerscope.scale.scratch import materialize

_BLOCK_BYTES = 4 << 20


def find_benchmark_copies(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.15,
    recall: float = 0.99,
    min_item_words: int = 5,
    shard_bytes: int = 8 << 20,
    excerpts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edits`` and ``end_word`` for each document-item match.

    A match is a span within ``max_edit_rate`` edits per word of the whole item, ignoring case and
    punctuation. Exact matches are always found; matches at the edit limit are found with a
    probability of about ``recall``. ``end_word`` is the word offset at which the match ends.
    Benchmarks larger than ``shard_bytes`` are sharded, with one corpus scan per shard.

    Items longer than 64 words are split into equal passages of at most 64 words. If ``excerpts``
    is set, a match on any single passage also counts, and ``edits`` includes the missing words.
    Items shorter than ``min_item_words`` could occur by chance, so they must equal an entire line
    or text.

    Items with no words are ignored, and duplicate items are all reported. Null and empty texts
    never match. Each row is searched independently and in full, including duplicates and rows with
    a null id. Other columns are ignored.
    """
    if not 0 <= max_edit_rate < 0.5:
        raise ValueError("The edit rate must be at least 0 and under 0.5")
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def search_shard(shard: pa.Table) -> DataFrame:
        items = shard["text"].combine_chunks().cast(pa.string())
        index = BenchmarkIndex(items, max_edit_rate, recall, min_item_words)
        return _search_index(
            docs, index, shard["item_id"].combine_chunks(), id_type, excerpts
        )

    return reduce(
        DataFrame.union, map(search_shard, _iter_shards(benchmark, shard_bytes))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns.

    Each row is filtered on its own text, even if its ``doc_id`` is duplicated or null.
    """
    docs = with_composite_ids(docs)
    contaminated_ids = (
        find_benchmark_copies(docs, benchmark, **search_options)
        .select("doc_id")
        .distinct()
    )
    return restore_doc_ids(lookup(docs, contaminated_ids, "doc_id", "anti"))


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more Arrow shards, each exceeding ``shard_bytes`` by at most one item."""
    items = benchmark.select("item_id", "text", octet_length("text").alias("bytes"))
    items = items.filter("bytes > 0")
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield items.toArrow()
        return
    items = materialize(
        running_totals(items, [], ["text", "item_id"], {"end": "bytes"})
    )
    for start in range(0, total_bytes, shard_bytes):
        yield items.filter(col("end").between(start + 1, start + shard_bytes)).toArrow()


def _search_index(
    docs: DataFrame,
    index: BenchmarkIndex,
    item_ids: pa.Array,
    id_type: str,
    excerpts: bool,
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, item_ids.to_pylist())
    )
    match_type = pa.struct(
        [("item_id", item_ids.type), ("edits", pa.int32()), ("end_word", pa.int32())]
    )

    def find_matches(texts: pa.StringArray) -> pa.ListArray:
        worker_index, ids = broadcast_index.value
        results = worker_index.search(texts, excerpts)
        with_ids = [
            [{**match, "item_id": ids[match["item"]]} for match in matches]
            for matches in results
        ]
        return pa.array(with_ids, pa.list_(match_type))

    return_type = f"array<struct<item_id:{id_type}, edits:int, end_word:int>>"
    matches_col = map_blocks(
        find_matches, return_type, "text", block_bytes=_BLOCK_BYTES
    ).alias("copies")
    try:
        return materialize(
            docs.select("doc_id", matches_col).select("doc_id", inline("copies"))
        )
    finally:
        broadcast_index.destroy()
