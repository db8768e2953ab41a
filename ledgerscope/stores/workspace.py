"""The shared directory where jobs store tables, reports and streaming checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ledgerscope.errors import ColumnMappingError
from ledgerscope.scale.scratch import new_scratch_path
from ledgerscope.stores.table import StoredTable


@dataclass(frozen=True)
class Workspace:
    """A storage root through which jobs share persisted state."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in shared cluster storage, deleted on application exit."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> StoredTable:
        """Open a table, which need not exist yet."""
        path = self.path(f"tables/{name}")
        return StoredTable(self.spark, path, key, schema, partition_by, sort_by)

    def open_schema(
        self, name: str, base_ddl: str, incoming_schema: StructType | None = None
    ) -> StructType:
        """Return a table's evolved schema: its declared columns, then all columns added since.

        New columns in ``incoming_schema`` are persisted. Each column keeps its original type.
        """
        schema_table = StoredTable(self.spark, self.path(f"columns/{name}"))
        base_schema = StructType.fromDDL(base_ddl)
        schema = schema_table.read().schema if schema_table.exists() else base_schema
        stored_types = {field.name.lower(): field.dataType for field in schema}
        extra_fields = [
            field
            for field in incoming_schema or ()
            if field.name not in base_schema.names
        ]
        for field in extra_fields:
            if stored_types.get(field.name.lower()) not in (
                None,
                StringType(),
                field.dataType,
            ):
                type_name = stored_types[field.name.lower()].simpleString()
                raise ColumnMappingError(
                    f"Cast {field.name} to {type_name}, as which it is stored"
                )
        new_fields = [
            field for field in extra_fields if field.name.lower() not in stored_types
        ]
        if new_fields:
            schema = StructType([*schema, *new_fields]).toNullable()
            schema_table.replace(self.spark.range(0).select().to(schema))
        return schema

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Overwrite the named report with a job's findings and return the written rows."""
        return self._report_table(name).replace(findings)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of the named report."""
        return self._report_table(name).read()

    def _report_table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(f"reports/{name}"))
