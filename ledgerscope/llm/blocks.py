"""Apply vectorized functions to a text column in blocks of bounded size."""

import io
import math
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, starmap
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from ledgerscope.llm.arrays import text_bytes
from ledgerscope.scale.scratch import get_application_folder

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256
_BLOCK_BYTES = 1 << 20
_COUNTING_BLOCK_BYTES = 1 << 18
# Cap the number of counting tasks because each one shuffles entire count tables.
_COUNTING_TASKS = 16


@dataclass(frozen=True)
class CountTables:
    """Compressed count tables, decompressed individually on access to limit memory use."""

    shape: tuple[int, ...]
    packed: dict[int, bytes]

    def __getitem__(self, number: int) -> np.ndarray:
        if number not in self.packed:
            return np.zeros(self.shape, np.uint32)
        return _decompress_counts(self.packed[number], self.shape)


def map_blocks(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column | str,
    block_bytes: int = _BLOCK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF that returns one value per text.

    Each call receives about ``block_bytes`` of text, keeping arrays small regardless of Spark's
    batch size. Texts are never split across blocks. Null texts become empty strings, and invalid
    UTF-8 bytes become replacement characters.
    """
    _distribute_package(SparkSession.active().sparkContext)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch.flatten(), block_bytes):
                yield func(*block)
        _release_freed_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in each filter on its result.
    block_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return block_udf(struct(make_valid_utf8(text_col), *extra_cols))


def count_blocks(
    update_counts: Callable[..., None],
    shape: tuple[int, ...],
    df: DataFrame,
    text_col: str,
    *extra_cols: str,
    by: str,
) -> CountTables:
    """Build count tables per group by calling ``update_counts(counts, texts, *extra_cols)``.

    The ``by`` column holds the group index, and each group has ``shape[0]`` consecutive tables.
    Tasks compute partial counts one group at a time, and a second stage sums them. Texts are
    passed to ``update_counts`` as described in ``map_blocks``.
    """
    context = df.sparkSession.sparkContext
    _distribute_package(context)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = (
            (group.as_py(), batch.filter(pc.equal(batch[by], group)).drop_columns(by))
            for batch in batches
            for group in batch[by].unique()
        )
        for group, group_batches in groupby(keyed_batches, itemgetter(0)):
            counts = np.zeros(shape, np.uint32)
            for _, group_batch in group_batches:
                for block in _iter_blocks(group_batch.columns, _COUNTING_BLOCK_BYTES):
                    update_counts(counts, *block)
            yield from starmap(_compress_counts, enumerate(counts, group * len(counts)))
        _release_freed_memory()

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(shape[1:], np.uint32))
        for batch in batches:
            for number, compressed in zip(*batch.columns, strict=True):
                totals[number.as_py()] += _decompress_counts(
                    compressed.as_py(), shape[1:]
                )
        yield from starmap(_compress_counts, totals.items())
        _release_freed_memory()

    num_partitions = min(context.defaultParallelism, _COUNTING_TASKS)
    partitioned_df = df.select(
        make_valid_utf8(text_col).alias(text_col), *extra_cols, by
    ).repartition(num_partitions)
    schema = "number int, counts binary"
    partial_counts = partitioned_df.sortWithinPartitions(by).mapInArrow(
        count_partition, schema
    )
    total_counts = partial_counts.repartitionById(num_partitions, "number").mapInArrow(
        merge_counts, schema
    )
    return CountTables(shape[1:], dict(total_counts.collect()))


def _release_freed_memory() -> None:
    """Return unused memory to the OS so idle workers do not stay at their peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _compress_counts(number: int, counts: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(counts.data, "zstd", asbytes=True)
    return pa.record_batch(
        {"number": pa.array([number], pa.int32()), "counts": [compressed]}
    )


def _decompress_counts(compressed: bytes, shape: tuple[int, ...]) -> np.ndarray:
    size = math.prod(shape) * np.dtype(np.uint32).itemsize
    return np.ndarray(shape, np.uint32, pa.decompress(compressed, size, "zstd", True))


def _iter_blocks(columns: list[pa.Array], block_bytes: int) -> Iterator[list[pa.Array]]:
    """Yield column slices with about ``block_bytes`` of text. The text column must come first."""
    texts, *extra_cols = columns
    texts = texts.cast(pa.string()).fill_null("")
    byte_offsets = text_bytes(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
    block_starts = np.unique(byte_offsets // block_bytes, return_index=True)[1].tolist()
    for start, end in zip(block_starts, [*block_starts[1:], len(texts)], strict=False):
        yield [column[start:end] for column in (texts, *extra_cols)]


@lru_cache
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to executors as a zip file so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{get_application_folder(SparkSession.active())}/{package_dir.name}-{uuid4().hex}.zip"
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(archive_path)
