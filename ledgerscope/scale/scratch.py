"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, wraps
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerscope.errors import UnsafePathError
from ledgerscope.sources.files import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise UnsafePathError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscope-"))
    return context.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is removed on exit."""
    return _create_application_folder(spark.sparkContext, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, removed when its ``scratch_scope`` or the application ends."""
    return f"{_scope.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose intermediate tables are removed on exit."""
    with Folder(spark, get_application_folder(spark)).temporary("scope") as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, enables downstream column pruning and gives Spark the actual size.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result, then remove its intermediate tables."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "rows")
        with scratch_scope(rows.sparkSession):
            return _write_and_reload(compute(rows, *args, **kwargs), path)

    return wrapper


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@lru_cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    prefix = f"ledgerscope-{context.applicationId}"
    return Folder(SparkSession.active(), shared).subfolder_until_exit(prefix)
