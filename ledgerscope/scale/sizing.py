"""Partition sizing helpers that keep task size bounded as data volume grows."""

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

# Ledger rows are about 20 times larger in memory than on disk.
TASK_BYTES = 16 << 20
TASK_ROWS = 250_000
# Below this many rows per task, extra parallelism is not worth the overhead.
_MIN_TASK_ROWS = 10_000

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_settings_lock = RLock()


def estimate_partition_count(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate the number of partitions needed for each task to aggregate in memory.

    Spark's own choice is based on compressed size and capped at the session's shuffle partitions.
    Triggers a count unless ``row_count`` is given.
    """
    row_count = df.count() if row_count is None else row_count
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / TASK_ROWS), min(num_cores, row_count // _MIN_TASK_ROWS), 1
    )


def repartition_by_key(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition by key, sized for ``max_rows``. Spark picks the count if they fit one task."""
    if max_rows <= TASK_ROWS:
        return df.repartition(*keys)
    return df.repartition(estimate_partition_count(df, max_rows), *keys)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input and shuffle partition sizes so that tasks can sort without spilling.

    Smaller configured sizes are preserved. A Parquet row group is never split.
    """
    with ExitStack() as stack:
        with _settings_lock:
            for name in _SIZE_SETTINGS:
                size = spark.conf.get(name, None)
                if size is None or _parse_size_bytes(size) > TASK_BYTES:
                    stack.enter_context(session_setting(spark, name, str(TASK_BYTES)))
        yield


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the one that changed it restores it."""
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if previous_value is None:
                spark.conf.unset(name)
            elif previous_value != value:
                spark.conf.set(name, previous_value)


def _parse_size_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
