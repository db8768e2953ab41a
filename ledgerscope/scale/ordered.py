"""Top-N, running totals, lag and percentiles over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    log2,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerscope.functions.money import integer_divide, coalesce_zero
from ledgerscope.scale.joins import join_on, lookup, get_shuffle_partitions
from ledgerscope.scale.scratch import materialize

_SLICE = "_slice"

# The first pass of a percentile search uses this many buckets for each doubling of the value.
# Later passes split the bucket containing the percentile into this many equal-width buckets.
_BUCKETS_PER_DOUBLING = 8
_PARTS_PER_BUCKET = 1 << 20


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1000 before the shuffle, so each task shuffles at most
    ``limit`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running sums per group. ``totals`` maps each new column to the column it sums.

    The rows are range-partitioned evenly. Each partition is summed independently, then offset by
    the group's total from preceding partitions. ``order_by`` must be unique within a group.
    """
    partitioned = _range_partition(df, keys, order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*keys, _SLICE)
        .agg(*[F.sum(source).alias(name) for name, source in totals.items()])
        .select(
            *keys,
            _SLICE,
            count("*").over(preceding_window).alias("_earlier"),
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carry"),
        )
        .filter(col("_earlier") > 0)
        .drop("_earlier")
    )
    cumulative_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: coalesce_zero(F.sum(source).over(cumulative_window))
        + coalesce_zero(col("_carry")[name])
        for name, source in totals.items()
    }
    return (
        _join_carryover(partitioned, carryover, keys)
        .withColumns(running_sums)
        .drop(_SLICE, "_carry")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: the ``order_by`` and ``columns`` of the group's preceding row, or null."""
    partitioned = _range_partition(df, keys, [order_by])
    row_struct = struct(order_by, *columns)
    carryover = (
        partitioned.groupBy(*keys, _SLICE)
        .agg(*[max_by(name, order_by).alias(name) for name in (order_by, *columns)])
        .select(
            *keys,
            _SLICE,
            lag(row_struct)
            .over(Window.partitionBy(*keys).orderBy(_SLICE))
            .alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    previous_in_partition = lag(row_struct).over(
        Window.partitionBy(*keys, _SLICE).orderBy(order_by)
    )
    return (
        _join_carryover(partitioned, carryover, keys)
        .withColumn("previous", coalesce(previous_in_partition, "_carry"))
        .drop(_SLICE, "_carry")
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: Column, percent: Column | int = 50
) -> DataFrame:
    """Return each group's ``size`` and ``percentile`` of a non-negative integer, without sorting.

    Uses the nearest-rank method: ``percent`` of the size, rounded up. ``percent`` may be a key
    column. A histogram locates the bucket containing that rank, and the bucket is subdivided
    until one value remains. This takes two passes for typical amounts and four at most.
    """
    values = df.select(*keys, value.alias("value"))
    bucket_aggs = [
        count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    log_bucket = floor(log2(col("value") + 1) * _BUCKETS_PER_DOUBLING)
    histogram = (
        values.groupBy(*keys, log_bucket.alias("bucket"))
        .agg(*bucket_aggs)
        .withColumn("size", F.sum("rows").over(Window.partitionBy(*keys)))
        .withColumn("position", integer_divide(col("size") * percent + 99, 100))
    )
    target_buckets = _find_bucket_at_position(histogram, keys)
    while not target_buckets.filter(col("low") < col("high")).isEmpty():
        in_range = col("value").between(col("low"), col("high"))
        bucket_width = integer_divide(col("high") - col("low"), _PARTS_PER_BUCKET) + 1
        sub_bucket = integer_divide(col("value") - col("low"), bucket_width)
        histogram = (
            lookup(values, target_buckets, keys, "inner", in_range)
            .groupBy(*keys, "size", "position", sub_bucket.alias("bucket"))
            .agg(*bucket_aggs)
        )
        target_buckets = _find_bucket_at_position(histogram, keys)
    return target_buckets.select(*keys, "size", col("low").alias("percentile"))


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows, add partition IDs and materialize to pin the sampled boundaries."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))


def _join_carryover(
    partitioned: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Only a partition's first group can carry over, so at most one row per partition is broadcast.
    joined = join_on(partitioned, broadcast(carryover), [*keys, _SLICE], null_safe=True)
    # Hash partitioning would assign several ranges to some tasks and none to others.
    return joined.repartitionById(get_shuffle_partitions(partitioned), _SLICE)


def _find_bucket_at_position(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's bucket containing ``position``, with the position made relative to it."""
    preceding_count = F.sum("rows").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - col("rows")
    return materialize(
        histogram.withColumn("position", col("position") - preceding_count)
        .filter(col("position").between(1, col("rows")))
        .select(*keys, "size", "position", "low", "high")
    )
