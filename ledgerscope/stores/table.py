"""A Parquet table with append, upsert and replace operations that are safe to interrupt."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from ledgerscope.errors import UnknownTableError
from ledgerscope.functions.text import quoted
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import small_tasks
from ledgerscope.sources.commits import (
    APPEND,
    COMMIT_COLUMN,
    SUCCESS_MARKER_OPTION,
    REPLACE,
    UPSERT,
    Commit,
    CommitLog,
)

# True on a tombstone: a key-only row that deletes earlier rows with the same key.
_TOMBSTONE_COLUMN = "_withdrawn"

# Upserts are merged on read, so the table is compacted once this many have accumulated.
MAX_PENDING_UPSERTS = 64
# Appends only add file listing cost to reads. They are compacted once their count reaches both this
# threshold and the number of all earlier commits, so no row is rewritten more than a few times.
MIN_PENDING_APPENDS = 64


class StoredTable:
    """A table in which each commit writes only the changed rows, to its own directory.

    Each write method returns the rows it wrote, read back from their files. A write with a
    ``token`` is idempotent: retrying it returns the rows from the original commit.

    Args:
        key: The key columns for ``upsert``. Keys need not be unique; for example, all rows of
            one result may share a key.
        schema: The table schema. Defaults to the schema of the rows written.
        partition_by: The partition column, which should have low cardinality within a commit.
        sort_by: A column to sort each file by, so that filters on it skip most Parquet pages.
            Unlike high-cardinality partitioning, this avoids both a shuffle and small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.path = path
        self.log = CommitLog(spark, path)
        self._spark = spark
        self._key = list(key)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._declared = declared_schema.toNullable() if declared_schema else None
        self._schema = self._declared
        self._partition_by = partition_by
        self._order = [column for column in (partition_by, sort_by) if column]

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self.log.finished())

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        ``key_filter`` is a predicate on key columns. It is also applied to the upsert scan.
        """
        commits = self.log.current()
        if not commits:
            return self._no_rows()
        predicate = lit(True) if key_filter is None else key_filter
        upserts = [commit for commit in commits[1:] if commit.kind == UPSERT]
        if not upserts:
            return _drop_tombstones(self._scan(commits).filter(predicate))
        split = commits.index(upserts[-1])
        older, recent = (
            self._scan(group).filter(predicate)
            for group in (commits[:split], commits[split:])
        )
        upserts_by_key = self._scan(upserts).filter(predicate).groupBy(*self._key)
        latest = upserts_by_key.agg(F.max(COMMIT_COLUMN).alias("_newest"))
        superseded = col(COMMIT_COLUMN) < col("_newest")
        live = join_back(
            older, latest, self._key, "anti", superseded, null_safe=True, sparse=True
        )
        return _drop_tombstones(live.unionByName(recent))

    def matching(
        self, df: DataFrame, on: Sequence[str], rising: str | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on the join keys ``on`` (a semi join).

        Stored rows that cannot match are not shuffled. ``rising`` names a join key whose values
        mostly increase over time, so a range filter on it skips nearly all older files.
        If the table receives upserts, this column must be part of the table key.
        """
        if not self.exists():
            return self._no_rows()
        stored = self.read(_range_predicate(df, rising) if rising else None)
        return join_back(stored, df.select(*on).distinct(), on, "semi", sparse=True)

    def unseen(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the distinct rows of ``df`` whose ID is not yet in the table."""
        if not self.exists():
            return df.distinct()
        df = materialize(df.distinct())
        existing_ids = self.matching(df, [id_column], rising=id_column).select(
            id_column
        )
        return join_back(df, existing_ids, id_column, "anti")

    def highest(self, column: str) -> object:
        """Return a column's maximum across the current commits, including superseded rows."""
        commits = self.log.current()
        max_row = (
            commits and self._scan(commits).select(column).orderBy(desc(column)).first()
        )
        return max_row[0] if max_row else None

    def conform(self, df: DataFrame) -> DataFrame:
        """Apply any declared schema, dropping extra columns and filling missing ones with null."""
        return df.to(self._declared) if self._declared else df

    def start_as(self, df: DataFrame) -> "StoredTable":
        """Initialize the table from ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)
        return self

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append rows to the table."""
        commits = self.log.current()
        if commits and len(commits) > max(MIN_PENDING_APPENDS, commits[0].number):
            self.compact()
        return self._commit(APPEND, df, token)

    def upsert(
        self, df: DataFrame, withdraw: DataFrame | None = None, token: str | None = None
    ) -> DataFrame:
        """Upsert ``df``, removing all existing rows whose key is in ``df`` or ``withdraw``."""
        if (
            sum(commit.kind == UPSERT for commit in self.log.current())
            >= MAX_PENDING_UPSERTS
        ):
            self.compact()
        return self._commit(UPSERT, df, token, withdraw)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._commit(REPLACE, df)

    def compact(self) -> None:
        """Rewrite the table as a single commit, so that reads need only a plain scan."""
        self.replace(self.read())

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        token: str | None = None,
        withdraw: DataFrame | None = None,
    ) -> DataFrame:
        df = self.conform(df)
        self._schema = self._declared or df.schema
        commit = self.log.find(token) if token else None
        if commit is None:
            commit = self.log.begin(kind, token)
            if withdraw is not None:
                tombstones = withdraw.select(
                    *self._key, lit(True).alias(_TOMBSTONE_COLUMN)
                )
                df = df.unionByName(tombstones, allowMissingColumns=True)
            if self._order:
                df = df.sortWithinPartitions(*self._order)
            writer = df.write.option(SUCCESS_MARKER_OPTION, True)
            with small_tasks(df.sparkSession) if self._order else nullcontext():
                writer.parquet(commit.path, partitionBy=self._partition_by)
        return _drop_tombstones(self._scan([commit]))

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if self._schema is None:
            self._schema = (
                self._spark.read.parquet(commits[-1].path)
                .drop(_TOMBSTONE_COLUMN)
                .schema
            )
        read_schema = StructType(list(self._schema)).add(_TOMBSTONE_COLUMN, "boolean")
        reader = self._spark.read.schema(read_schema.add(COMMIT_COLUMN, "string"))
        df = reader.option("basePath", self.path).parquet(
            *[commit.path for commit in commits]
        )
        return df.select(*map(quoted, read_schema.names))

    def _no_rows(self) -> DataFrame:
        if self._declared is None:
            raise UnknownTableError(f"Nothing is stored at {self.path}")
        return self._spark.range(1).filter(lit(False)).select().to(self._declared)


def _range_predicate(df: DataFrame, column: str) -> Column:
    # Collect the bounds as strings, since a Python datetime round trip shifts them by time zone.
    bounds = df.agg(
        *[agg_fn(column).cast("string") for agg_fn in (F.min, F.max)]
    ).first()
    data_type = df.schema[column].dataType
    return col(column).between(*[lit(bound).cast(data_type) for bound in bounds])


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(col(_TOMBSTONE_COLUMN).isNull()).drop(
        _TOMBSTONE_COLUMN, COMMIT_COLUMN
    )
