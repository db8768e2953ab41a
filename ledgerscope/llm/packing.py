"""Pack tokenized documents into training sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the unassigned pieces together with the gaps (free space) of the open
sequences, assigns each piece to the smallest gap that fits it and is not taken by a larger piece,
and shrinks those gaps. Passes shuffle only lengths, never token ids.
"""

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerscope.llm.arrays import (
    to_list_array,
    to_struct_array,
    explode_indices,
    lengths_to_offsets,
)
from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.tokenizing import BLOCK_BYTES, SharedTokenizer, worker_encoder
from ledgerscope.scale.joins import join_on
from ledgerscope.scale.ordered import running_totals
from ledgerscope.scale.scratch import materialize

_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Pack every document, followed by ``eos_id``, into sequences of at most ``capacity`` tokens.

    Only documents that exceed the capacity are split, into full pieces and a remainder. Returns one
    row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length``,
    ``ids_crc32`` (of the token ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset`` (within the sequence).

    A null or empty text produces only the EOS token. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces no rows.
    """
    return best_fit(
        _tokenize_and_split(docs, tokenizer_file, capacity, eos_id, with_ids=False),
        capacity,
    )


def build_sequences(
    docs: DataFrame,
    packed: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    eos_id: int = 1,
) -> DataFrame:
    """Assemble the token ``ids`` of each sequence from the output of ``pack_documents``.

    The arguments must match those used for packing. ``offsets`` holds the start position of each
    piece, for masking attention between documents.
    """
    token_ids = _tokenize_and_split(
        docs, tokenizer_file, capacity, eos_id, with_ids=True
    )
    token_ids = token_ids.select(*_PIECE_KEY, "ids").dropDuplicates(_PIECE_KEY)
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        join_on(packed, token_ids, _PIECE_KEY, "inner", null_safe=True)
        .groupBy("sequence_id")
        .agg(
            flatten(sorted_pieces["ids"]).alias("ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    Ties on length are broken by the other columns, so the result does not depend on partitioning.
    A new sequence is opened only when the unassigned pieces cannot fit without it.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    waiting = materialize(pieces.select(struct("*").alias("piece")))
    gaps = spark.range(0).select(
        col("id").alias("sequence_id"), col("id").alias("size")
    )
    assignments = [waiting.limit(0).withColumn("sequence_id", lit(None).cast("bigint"))]
    next_id = 0
    while True:
        piece_counts, gap_counts = _compute_size_histograms(waiting, gaps, capacity)
        if not piece_counts.any():
            break
        num_new = _min_new_sequences(piece_counts, gap_counts)
        gaps = gaps.union(
            spark.range(next_id, next_id + num_new).select("id", lit(capacity))
        )
        next_id += num_new
        gap_counts[capacity] += num_new
        matched = materialize(
            _match(waiting, _split_gaps_into_slots(gaps, piece_counts, gap_counts))
        )
        slots = matched.filter(col("sequence_id").isNotNull())
        assignments.append(
            slots.filter(col("piece").isNotNull()).select("piece", "sequence_id")
        )
        waiting = matched.filter(col("sequence_id").isNull()).select("piece")
        gaps = (
            slots.filter("free > 0")
            .groupBy("sequence_id")
            .agg(F.sum("free").alias("size"))
        )

    sequence_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("piece.length"), "piece")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return reduce(DataFrame.union, assignments).select(
        "piece.*", "sequence_id", offset.alias("offset")
    )


def _match(waiting: DataFrame, slots: DataFrame) -> DataFrame:
    """Match pieces to slots in a single pass.

    Returns each slot with its ``piece``, if any, and ``free`` space, plus the unmatched pieces.

    In descending size order, each slot is pushed onto a stack and each piece pops the top slot,
    which is the smallest that fits it. The stack height is a running total, so all ranges of the
    sorted rows are processed in parallel: a piece's slot is the previous row at the same height.
    Pieces competing for a slot differ in rank and therefore in height, and each height has at most
    two rows per size.
    """
    pieces = waiting.select(
        col("piece.length").alias("size"), lit(-1).alias("step"), "piece"
    )
    stack_ops = slots.withColumn("step", lit(1)).unionByName(
        pieces, allowMissingColumns=True
    )
    size_order = [desc("size"), desc("step")]
    with_height = running_totals(
        stack_ops, [], [*size_order, "sequence_id", "piece"], {"height": "step"}
    )
    is_slot = col("step") == 1
    height_window = Window.partitionBy("height").orderBy(*size_order)
    return (
        with_height.withColumn("height", col("height") + when(is_slot, 0).otherwise(1))
        .withColumns(
            {
                "taker": lead("piece").over(height_window),
                "is_first": row_number().over(height_window) == 1,
            }
        )
        .filter(is_slot | col("is_first"))
        .select(
            "sequence_id",
            when(is_slot, col("taker")).otherwise(col("piece")).alias("piece"),
            (col("size") - coalesce("taker.length", lit(0))).alias("free"),
        )
    )


def _split_gaps_into_slots(
    gaps: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Split each gap into as many slots as possible that each fit the largest unassigned piece.

    This fills a sequence of many short pieces in a few passes instead of one pass per piece.
    Splitting stops once there is a slot for every piece.
    """
    max_length = int(np.flatnonzero(piece_counts)[-1])
    slots_by_split = np.cumsum(_reverse_cumsum(gap_counts)[max_length::max_length])
    max_splits = int(np.searchsorted(slots_by_split, piece_counts.sum()))
    num_splits = least(
        greatest(floor(col("size") / max_length) - 1, lit(0)), lit(max_splits)
    )
    slot_sizes = array_append(
        array_repeat(lit(max_length).cast("bigint"), num_splits.cast("int")),
        col("size") - num_splits * max_length,
    )
    return gaps.select("sequence_id", explode(slot_sizes).alias("size"))


def _compute_size_histograms(
    waiting: DataFrame, gaps: DataFrame, capacity: int
) -> np.ndarray:
    """Return the piece and gap counts by size, as an array of shape ``(2, capacity + 1)``."""
    length = col("piece.length")
    sizes = waiting.select(
        lit(0).alias("kind"), when(length.between(1, capacity), length).alias("size")
    ).union(gaps.select(lit(1), "size"))
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        if size is None:
            raise ValueError(f"Every length must be from 1 to {capacity}")
        counts[kind, size] = count
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed beyond the existing gaps.

    For every size, the pieces of at least that size must fit into the gaps of at least that size,
    both by total length and by count.
    """
    capacity = len(piece_counts) - 1
    cumulative_pieces = _reverse_cumsum(piece_counts)
    cumulative_gaps = _reverse_cumsum(gap_counts)
    excess_tokens = _reverse_cumsum(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    )
    count_bounds = (
        -(
            (cumulative_gaps[size::size].sum() - cumulative_pieces[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_tokens.max() // capacity), *count_bounds))


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def split_into_pieces(texts: pa.StringArray) -> pa.ListArray:
        encoded = worker_encoder(tokenizer).token_ids(texts)
        doc_offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype(
            "<i4", copy=False
        )
        doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices, piece_indices = explode_indices(piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        piece_offsets = lengths_to_offsets(piece_lengths)
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=piece_lengths,
            ids_crc32=np.array(
                [zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])]
            ),
            **({"ids": to_list_array(ids, piece_offsets)} if with_ids else {}),
        )
        return to_list_array(pieces, lengths_to_offsets(piece_counts))

    fields = "piece:int, start:bigint, length:bigint, ids_crc32:bigint"
    schema = f"array<struct<{fields}{', ids:array<int>' if with_ids else ''}>>"
    pieces = map_blocks(split_into_pieces, schema, "text", block_bytes=BLOCK_BYTES)
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline("pieces")
    )
