"""Join helpers with size-checked broadcasts and skew handling."""

import math
import operator
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerscope.functions.text import byte_length, quoted
from ledgerscope.scale.scratch import materialize
from ledgerscope.sources.files import parquet_size_bound

BROADCAST_LIMIT_SETTING = "spark.ledgerscope.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

# Building a broadcast takes several times its size in memory, so heap size caps the default limit.
_HEAP_TO_BROADCAST_RATIO = 16
# Spark estimates sizes from compressed files, so estimates are multiplied by this safety factor.
_ESTIMATE_MARGIN = 64
_MAX_FOOTERS = 8
_MAX_LISTED_VALUES = 1000
_VALUES_PER_ARRAY = 64
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# A key sets one bit in each word of its Bloom filter block. The false positive rate is about 0.1%.
_BLOOM_WORD_COLUMNS = [f"_filter_word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32
_BLOCK_BYTES = 8 * (len(_BLOOM_WORD_COLUMNS) + 4)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's size is within the broadcast limit.

    Parquet footers usually suffice for a few small files. Otherwise an aggregation measures it.
    """
    return _is_small_by_metadata(table) or _measure_size_bytes(
        table
    ) <= _get_broadcast_limit(table)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the limit, otherwise return it unchanged."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key and is usually small.

    A small table is broadcast to avoid shuffling ``rows``. A larger one uses a shuffle join.
    With ``sparse``, a Bloom filter limits the shuffle to rows that may match. Both inputs are then
    scanned several times, so materialize them first.
    """
    if how in ("semi", "anti") and condition is None:
        table = table.select(*_normalize_join_keys(on))
    if _is_small_in_memory(table) and _is_small_in_memory(rows):
        # A single-partition join avoids the extra job that a broadcast or shuffle would trigger.
        build_side = table.coalesce(1).hint("shuffle_hash")
        return join_on(rows.coalesce(1), build_side, on, how, condition, null_safe)
    if fits_broadcast(table):
        return join_on(rows, broadcast(table), on, how, condition, null_safe)
    if not sparse:
        return shuffle_join(rows, table, on, how, condition, null_safe)
    candidates, unmatched = _split_by_keys(rows, table, _normalize_join_keys(on))
    joined = shuffle_join(candidates, table, on, how, condition, null_safe)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join two large DataFrames so that adaptive query execution can split skewed partitions."""
    # Spark cannot split a shuffle shared with an adjacent aggregation. Null-safe keys hash
    # differently from grouping keys, so they always give the join its own shuffles.
    filtered_table = (
        table if null_safe else table.dropna(subset=_normalize_join_keys(on))
    )
    return join_on(rows, filtered_table, on, how, condition, null_safe=True)


def join_back(
    rows: DataFrame,
    aggregates: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Join group aggregates back to their rows. A window would send a whole group to one task.

    Aggregates whose size must be measured are materialized first to avoid computing them twice.
    """
    table = aggregates if _is_small_by_metadata(aggregates) else materialize(aggregates)
    return lookup(rows, table, on, how, condition, null_safe, sparse)


def flag_matching_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if a row's key is in a materialized table of distinct keys, else null.

    Keys that differ only in their last column are much smaller when packed into short arrays of
    those values. ``rows`` is shuffled only if even the packed table is too large to broadcast.
    """
    *group_keys, value_col = on
    flagged_keys = table.select(*on, lit(True).alias(flag_col))
    if fits_broadcast(flagged_keys):
        return join_on(rows, broadcast(flagged_keys), on)
    num_buckets = ceil(count("*") / _VALUES_PER_ARRAY).alias("_arrays")
    bucket_counts = materialize(flagged_keys.groupBy(*group_keys).agg(num_buckets))

    def assign_buckets(df: DataFrame) -> DataFrame:
        with_counts = join_on(df, broadcast(bucket_counts), group_keys)
        return with_counts.withColumn(
            "_array", pmod(xxhash64(value_col), "_arrays")
        ).drop("_arrays")

    if fits_broadcast(bucket_counts):
        bucket_keys = [*group_keys, "_array"]
        values = collect_list(value_col).alias("_listed")
        packed_keys = materialize(
            assign_buckets(flagged_keys).groupBy(*bucket_keys).agg(values)
        )
        if fits_broadcast(packed_keys):
            joined = join_on(assign_buckets(rows), broadcast(packed_keys), bucket_keys)
            is_match = when(array_contains("_listed", col(value_col)), True)
            return joined.withColumn(flag_col, is_match).drop("_array", "_listed")
    return lookup(rows, flagged_keys, on, sparse=True)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is guaranteed to be unique.

    Only key hashes are shuffled. The input is scanned several times and must not change.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("hash")).count().filter(col("count") > 1)
    )
    return _split_by_bloom_filter(
        rows, key_hash, materialize(duplicate_hashes.select("hash"))
    )


def cache_lookup_table(rows: DataFrame) -> DataFrame:
    """Compute a lookup table, such as settings or runs, once for reuse.

    A small result becomes a local relation, which can be filtered or collected without a Spark
    job. A larger one falls back to ``materialize``.
    """
    spark = rows.sparkSession
    collected_rows = (
        _coalesce_if_small(rows)._jdf.toDF().takeAsList(_MAX_LISTED_VALUES + 1)
    )
    if len(collected_rows) > _MAX_LISTED_VALUES:
        return materialize(rows)
    return DataFrame(
        spark._jsparkSession.createDataFrame(collected_rows, rows._jdf.schema()), spark
    )


def filter_by_values(
    rows: DataFrame, allowed_values: DataFrame, *columns: str
) -> DataFrame:
    """Keep the rows whose value in each of ``columns`` occurs in that column of ``allowed_values``.

    Short value lists use an ``isin`` filter instead of a join, so partitions and pages are pruned.
    """
    collected_rows = _coalesce_if_small(allowed_values.select(*columns)).take(
        _MAX_LISTED_VALUES + 1
    )
    for column in columns:
        if len(collected_rows) > _MAX_LISTED_VALUES:
            rows = lookup(
                rows, allowed_values.select(column).distinct(), column, "semi"
            )
        else:
            rows = rows.filter(
                col(column).isin(
                    sorted({row[column] for row in collected_rows} - {None})
                )
            )
    return rows


def join_on(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared column names.

    ``condition`` is an additional join predicate, and ``null_safe`` treats null keys as equal.
    """
    key_aliases = {name: f"_other_{name}" for name in _normalize_join_keys(on)}
    join_conditions = [
        (
            col(left_key).eqNullSafe(col(right_key))
            if null_safe
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread them across tasks.

    Each side of a skewed key is split into buckets of about ``tile_rows`` rows, and each bucket
    pair gets its own join key. Both inputs are scanned twice, so materialize expensive ones.
    """
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if("_is_left") / tile_rows).alias("_left_parts"),
        ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_parts"),
    )
    skewed_keys = broadcast_if_small(
        materialize(bucket_counts.filter(col("_left_parts") * col("_right_parts") > 1))
    )
    salted_keys = [*on, "_left_part", "_right_part"]
    # An explicit count stops Spark from coalescing partitions that are small only before the join.
    num_partitions = get_shuffle_partitions(left)

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(f"_{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        salted = rows.join(skewed_keys, list(on), "left").select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), num_buckets).alias(f"_{this_side}_part"),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(
                f"_{other_side}_part"
            ),
        )
        return salted.repartition(num_partitions, *salted_keys)

    salted_left = add_salt(left, "left", "right")
    salted_right = add_salt(right, "right", "left").hint("merge")
    joined = join_on(salted_left, salted_right, salted_keys, "inner", condition)
    return joined.drop("_left_part", "_right_part")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _split_by_keys(
    rows: DataFrame, table: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose join key may be in ``table`` and definite non-matches."""
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        # Equal values of different types hash differently.
        return rows, rows.limit(0)
    return _split_by_bloom_filter(
        rows, xxhash64(*on), table.select(xxhash64(*on).alias("hash"))
    )


def _split_by_bloom_filter(
    rows: DataFrame, probe_hash: Column, build_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass a Bloom filter of ``build_hashes`` and those that fail.

    The filter is capped at the broadcast limit. Overfilling it only raises the false positive rate.
    """
    max_blocks = _get_broadcast_limit(rows) // _BLOCK_BYTES
    if max_blocks < 1:
        return rows, rows.limit(0)
    num_blocks = min(math.ceil(build_hashes.count() / _KEYS_PER_BLOCK), max_blocks)
    if not num_blocks:
        return rows.limit(0), rows

    def get_bit_masks(key_hash: Column) -> dict[str, Column]:
        bit_positions = xxhash64(key_hash)
        one = lit(1).cast("bigint")
        return {
            word: call_function(
                "shiftleft",
                one,
                shiftright(bit_positions, 6 * index).bitwiseAND(63).cast("int"),
            )
            for index, word in enumerate(_BLOOM_WORD_COLUMNS)
        }

    word_aggs = [
        bit_or(mask).alias(word) for word, mask in get_bit_masks(col("hash")).items()
    ]
    bloom_filter = materialize(
        build_hashes.groupBy(pmod("hash", num_blocks).alias("_filter_block")).agg(
            *word_aggs
        )
    )
    key_hash = col("_filter_hash")
    probed = rows.withColumn("_filter_hash", probe_hash).join(
        broadcast(bloom_filter),
        pmod(key_hash, num_blocks) == col("_filter_block"),
        "left",
    )
    bit_checks = [
        col(word).bitwiseAND(mask) != 0
        for word, mask in get_bit_masks(key_hash).items()
    ]
    might_contain = coalesce(reduce(operator.and_, bit_checks), lit(False))
    temp_cols = ["_filter_hash", "_filter_block", *_BLOOM_WORD_COLUMNS]
    return probed.filter(might_contain).drop(*temp_cols), probed.filter(
        ~might_contain
    ).drop(*temp_cols)


def _get_broadcast_limit(table: DataFrame) -> int:
    spark = table.sparkSession
    return int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, None)
        or _get_default_broadcast_limit(spark.sparkContext)
    )


@lru_cache
def _get_default_broadcast_limit(context: SparkContext) -> int:
    max_heap_bytes = context._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_LIMIT, max_heap_bytes // _HEAP_TO_BROADCAST_RATIO)


def _is_estimated_small(table: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is small. It understates very repetitive data."""
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes * _ESTIMATE_MARGIN <= _get_broadcast_limit(table)


def _is_small_in_memory(rows: DataFrame) -> bool:
    return _is_estimated_small(rows) and not rows.inputFiles()


def _coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so that collecting or aggregating takes one job.

    Local relations need no job and are returned unchanged.
    """
    is_local_relation = (
        rows._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"
    )
    return (
        rows.coalesce(1)
        if _is_estimated_small(rows) and not is_local_relation
        else rows
    )


def _is_small_by_metadata(table: DataFrame) -> bool:
    """Check whether plan statistics and Parquet footers show a small table, without a Spark job."""
    if not _is_estimated_small(table):
        return False
    files = table.inputFiles()
    if len(files) > _MAX_FOOTERS or not all(
        file.endswith(".parquet") for file in files
    ):
        return False
    return not files or parquet_size_bound(
        table.sparkSession, files
    ) <= _get_broadcast_limit(table)


def _measure_size_bytes(table: DataFrame) -> int:
    """Measure in-memory size: 8 bytes per field, plus row overhead and variable-width data."""
    row_bytes = lit(8 * (len(table.columns) + 3)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += byte_length(col(quoted(field.name)).cast("string"))
    return _coalesce_if_small(table).agg(F.sum(row_bytes)).first()[0] or 0


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
