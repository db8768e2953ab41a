"""Substring deduplication: remove long passages that already occur in an earlier document.

Texts are split into content-defined chunks, and each chunk's first occurrence is found by digest.
A run of duplicate chunks rarely aligns with the passage boundaries, so it is extended by comparing
the context around that first occurrence. A run that is still too short may belong to a long passage
in another document, so the digests of the overlapping word windows are checked. Word windows are
also the fallback where a text has too few chunk boundaries. Text is never shuffled by digest.

Matching collapses the whitespace between words to one byte, so spacing differences are ignored.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from ledgerscope.llm.arrays import to_struct_array
from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.chunking import (
    CHUNKED_TYPE,
    CHUNKS_TYPE,
    chunk_texts,
    get_overlapping_windows,
)
from ledgerscope.scale.joins import join_back, lookup, shuffle_join
from ledgerscope.scale.scratch import keeps_only_result, materialize

# Maximum number of bytes by which a run is extended on each side. This spans several chunks, so
# if the passage continued any further, those chunks would be part of a run themselves.
_CONTEXT_BYTES = 320

# ``version`` is a hash that distinguishes different texts with the same id.
_TEXT_KEY = ["doc_id", "version"]
_SOURCE_KEY = ["source", "source_version"]

_MULTI_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]{2,}"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("stop", pa.int32())])
)
_MATCH_TYPE = (
    f"struct<passages:array<struct<start:int, stop:int>>, windows:{CHUNKS_TYPE}>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("words", pa.int32())]
)
_EDIT_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]
)
_EDIT_TYPE = (
    "struct<text:string, spans:array<struct<start:int, length:int, words:int>>>"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` passages of at least ``min_words`` that also occur under a smaller id.

    ``removed_spans`` lists each passage's ``start`` and ``length`` in characters of the original
    text, and its number of ``words``. All whitespace runs compare equal. Shorter duplicates that
    overlap a passage are removed with it, since parts of a passage may occur earlier than the
    whole. Duplicates within one ``doc_id`` are kept.

    Texts without such a passage, including null and empty ones, are unchanged, and a full
    duplicate becomes empty. Duplicate rows get the same edits, and different texts with the same
    id are processed independently. Rows with a null id are unchanged. Other columns are preserved,
    but an existing ``removed_spans`` column is overwritten.
    """
    rows = docs.select(
        "doc_id", F.hash("text").alias("version"), struct("*").alias("row")
    )
    normalized_text = regexp_replace(
        make_valid_utf8("row.text"), _MULTI_WHITESPACE_PATTERN, " "
    ).alias("text")
    texts = rows.filter(col("doc_id").isNotNull()).select(*_TEXT_KEY, normalized_text)
    rows = lookup(rows, _passages(texts, min_words), _TEXT_KEY)

    def edit_block(block: pa.StringArray, passages: pa.ListArray) -> pa.StructArray:
        pairs = zip(
            block.cast(pa.binary()).to_pylist(), passages.to_pylist(), strict=True
        )
        return pa.array(
            [ranges and _remove_passages(text, ranges) for text, ranges in pairs],
            _EDIT_ARROW_TYPE,
        )

    affected_text = when(col("passages").isNotNull(), col("row.text"))
    edited = rows.select(
        "row",
        map_blocks(edit_block, _EDIT_TYPE, affected_text, "passages").alias("edit"),
    )
    row = (
        col("row")
        .withField("text", coalesce("edit.text", "row.text"))
        .withField("removed_spans", coalesce("edit.spans", array()))
    )
    return edited.select(row.alias("row")).select("row.*")


@keeps_only_result
def _passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted byte ranges of repeated ``passages`` for each text that has any."""

    def match_block(block: pa.StringArray, block_runs: pa.ListArray) -> pa.StructArray:
        pairs = zip(
            block.cast(pa.binary()).to_pylist(), block_runs.to_pylist(), strict=True
        )
        confirmed, candidates = zip(
            *[_classify_runs(*pair, min_words) for pair in pairs], strict=True
        )
        return to_struct_array(
            passages=pa.array(confirmed, _PASSAGES_ARROW_TYPE),
            windows=get_overlapping_windows(block, candidates, min_words),
        )

    chunk_result = map_blocks(
        lambda block: chunk_texts(block, min_words, _CONTEXT_BYTES),
        CHUNKED_TYPE,
        "text",
    )
    chunked = materialize(
        texts.select(*_TEXT_KEY, chunk_result.alias("cut")).select(*_TEXT_KEY, "cut.*")
    )
    runs = _find_repeated_runs(chunked)
    candidate_texts = shuffle_join(
        texts, _add_source_context(runs, texts), _TEXT_KEY, "inner"
    )
    match_result = map_blocks(match_block, _MATCH_TYPE, "text", "runs").alias("found")
    matches = materialize(
        candidate_texts.select(*_TEXT_KEY, match_result).select(*_TEXT_KEY, "found.*")
    )

    windows = matches.drop("passages").unionByName(chunked.drop("chunks"))
    windows = windows.select(*_TEXT_KEY, inline("windows"))
    is_later = col("doc_id") > col("source")
    repeated = join_back(
        windows, _find_shared_digests(windows), "digest", "semi", is_later
    )
    repeated = repeated.select(*_TEXT_KEY, "start", col("start") + col("length"))
    return _merge_passage_ranges(
        matches.select(*_TEXT_KEY, inline("passages")).union(repeated)
    )


def _merge_passage_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping ranges and collect them into a ``passages`` array.

    Starts and stops are sorted independently. A new passage begins wherever a start is at or after
    the previous stop.
    """
    distinct_ranges = collect_set(struct("start", "stop"))
    bounds = ranges.groupBy(*_TEXT_KEY).agg(
        sort_array(distinct_ranges["start"]).alias("starts"),
        sort_array(distinct_ranges["stop"]).alias("stops"),
    )

    def is_boundary(index: Column) -> Column:
        return coalesce(get("starts", index) >= get("stops", index - 1), lit(True))

    passages = arrays_zip(
        F.filter("starts", lambda _, index: is_boundary(index)).alias("start"),
        F.filter("stops", lambda _, index: is_boundary(index + 1)).alias("stop"),
    )
    return bounds.select(*_TEXT_KEY, passages.alias("passages"))


def _find_shared_digests(spans: DataFrame) -> DataFrame:
    """Return each ``digest`` found in multiple documents, with the smallest id as ``source``."""
    doc_id_bounds = spans.groupBy("digest").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
    )
    return doc_id_bounds.filter(col("source") < col("last")).drop("last")


@keeps_only_result
def _find_repeated_runs(chunked: DataFrame) -> DataFrame:
    """Find runs of consecutive chunks that first occur, in the same order, in ``source``.

    A text is its own source when it repeats chunks that also occur in a later document.
    """
    chunks = chunked.select(*_TEXT_KEY, posexplode("chunks")).select(
        *_TEXT_KEY, "pos", "col.*"
    )
    chunks = materialize(
        shuffle_join(chunks, _find_shared_digests(chunks), "digest", "inner")
    )
    in_source = col("doc_id") == col("source")
    earliest = F.min(struct("version", "start"))
    first_occurrences = (
        chunks.filter(in_source)
        .groupBy("digest")
        .agg(
            earliest["version"].alias("source_version"),
            earliest["start"].alias("source_start"),
        )
    )
    is_first_occurrence = (
        in_source & (col("version") == col("source_version")) & (col("shift") == 0)
    )

    alignment_key = [*_TEXT_KEY, *_SOURCE_KEY, "shift"]
    rank = dense_rank().over(Window.partitionBy(*alignment_key).orderBy("pos"))
    return (
        shuffle_join(chunks.distinct(), first_occurrences, "digest", "inner")
        .withColumn("shift", col("source_start") - col("start"))
        .filter(~is_first_occurrence)
        .withColumn("run", col("pos") - rank)
        .groupBy(*alignment_key, "run")
        .agg(
            F.min("start").alias("start"),
            F.min("source_start").alias("source_start"),
            (F.max(col("start") + col("length")) - F.min("start")).alias("length"),
        )
        .drop("shift", "run")
    )


def _add_source_context(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect ``runs`` per text, with context ``before`` and ``after`` from an earlier source."""
    span_key = [*_SOURCE_KEY, "source_start", "length"]
    is_earlier = col("source") < col("doc_id")
    sources = texts.select(*_TEXT_KEY, make_valid_utf8("text").cast("binary"))
    source_spans = runs.filter(is_earlier).select(*span_key).distinct()
    start = col("source_start")
    stop = col("source_start") + col("length")
    lookback = least(start, lit(_CONTEXT_BYTES))
    context = join_back(
        sources.toDF(*_SOURCE_KEY, "text"), source_spans, _SOURCE_KEY, "inner"
    )
    context = context.select(
        *span_key,
        col("text").substr(start - lookback + 1, lookback).alias("before"),
        col("text").substr(stop + 1, lit(_CONTEXT_BYTES)).alias("after"),
    )
    return (
        shuffle_join(runs, context.distinct(), span_key, "left", is_earlier)
        .groupBy(*_TEXT_KEY)
        .agg(collect_list(struct("start", "length", "before", "after")).alias("runs"))
    )


def _classify_runs(
    text: bytes, runs: list[dict], min_words: int
) -> tuple[list[tuple], list[tuple]]:
    """Return the byte ranges of confirmed passages and of candidates that may be part of one.

    Overlapping duplicates form a passage if at least one of them reaches ``min_words`` on its own.
    """
    normalized_text = text.translate(_WHITESPACE_TO_SPACE)
    extended_ranges = [
        _extend(normalized_text, **run) for run in runs if run["before"] is not None
    ]
    same_doc_runs = [run for run in runs if run["before"] is None]
    confirmed = []
    candidates = [(run["start"], run["start"] + run["length"]) for run in same_doc_runs]
    for start, stop, members in _merge_intervals(extended_ranges):
        max_words = max(
            len(text[low:high].split(maxsplit=min_words)) for low, high in members
        )
        (confirmed if max_words >= min_words else candidates).append((start, stop))
    return confirmed, candidates


def _remove_passages(text: bytes, passages: list[dict]) -> dict:
    """Return the text with the passages removed, along with their spans in the original text."""
    fragments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    to_original_offset = _build_offset_mapper(text)
    for passage in passages:
        start = to_original_offset(passage["start"])
        stop = to_original_offset(passage["stop"])
        fragments.append(text[byte_offset:start].decode())
        length = len(text[start:stop].decode())
        word_count = len(text[start:stop].split())
        spans.append(
            {
                "start": char_offset + len(fragments[-1]),
                "length": length,
                "words": word_count,
            }
        )
        byte_offset = stop
        char_offset = spans[-1]["start"] + length
    return {
        "text": _join_fragments([*fragments, text[byte_offset:].decode()]),
        "spans": spans,
    }


def _build_offset_mapper(text: bytes) -> Callable[[int], int]:
    """Return a function that maps offsets in the whitespace-collapsed text back to ``text``."""
    gap_offsets, removed_bytes = [], [0]
    for gap in re.finditer(_MULTI_WHITESPACE_PATTERN.encode(), text):
        gap_offsets.append(gap.start() - removed_bytes[-1])
        removed_bytes.append(removed_bytes[-1] + len(gap[0]) - 1)
    return lambda offset: offset + removed_bytes[bisect_left(gap_offsets, offset)]


def _merge_intervals(
    ranges: Iterable[tuple[int, int]],
) -> list[tuple[int, int, list[tuple]]]:
    """Merge overlapping ranges, returning each interval's start, stop and member ranges."""
    merged: list[tuple[int, int, list[tuple]]] = []
    for low, high in sorted(ranges):
        overlaps = merged and low < merged[-1][1]
        start, stop, members = merged.pop() if overlaps else (low, high, [])
        members.append((low, high))
        merged.append((start, max(stop, high), members))
    return merged


def _extend(
    text: bytes, start: int, length: int, before: bytes, after: bytes
) -> tuple[int, int]:
    """Extend a run in both directions by the whole words that match its source's context."""
    stop = start + length
    left_extension = _common_word_prefix_length(
        text[max(start - _CONTEXT_BYTES, 0) : start][::-1], before[::-1]
    )
    start = start - left_extension
    stop = stop + _common_word_prefix_length(text[stop : stop + _CONTEXT_BYTES], after)
    next_space = text.find(b" ", stop)
    return text.rfind(b" ", 0, start) + 1, len(text) if next_space < 0 else next_space


def _common_word_prefix_length(left: bytes, right: bytes) -> int:
    """Return the byte length of the longest common prefix of whole words.

    An input shorter than ``_CONTEXT_BYTES`` has reached the end of its text, which counts as a
    word boundary.
    """
    left, right = (
        context.translate(_WHITESPACE_TO_SPACE).ljust(_CONTEXT_BYTES)
        for context in (left, right)
    )
    diff_bits = int.from_bytes(left, "big") ^ int.from_bytes(right, "big")
    prefix_length = _CONTEXT_BYTES - (diff_bits.bit_length() + 7) // 8
    return len(left[: left.rfind(b" ", 0, prefix_length) + 1].rstrip())


def _join_fragments(fragments: list[str]) -> str:
    """Join stripped fragments with a newline if the whitespace between had one, else a space."""
    joined, gap = [], ""
    for fragment in fragments:
        stripped = fragment.strip()
        gap += fragment[: fragment.find(stripped)] if stripped else fragment
        if stripped:
            joined += ["\n" if "\n" in gap else " ", stripped]
            gap = fragment[len(fragment.rstrip()) :]
    return "".join(joined[1:])
