"""Storage for review tasks."""

from pyspark.sql import DataFrame

from ledgerscope.functions.dates import utc_now
from ledgerscope.operators.tasks import find_new_tasks
from ledgerscope.scale.joins import filter_by_values
from ledgerscope.schemas import RESULT_ID, TABLES
from ledgerscope.stores.workspace import Workspace


class TaskStore:
    """An append-only task store, so existing tasks keep their status and assignee."""

    def __init__(self, workspace: Workspace):
        self._table = workspace.table("tasks", schema=TABLES["review_tasks"])

    def start_as(self, tasks: DataFrame) -> "TaskStore":
        """Initialize the store from ``tasks`` if its table does not exist yet."""
        self._table.start_as(tasks)
        return self

    def tasks(self) -> DataFrame:
        """Return all stored tasks."""
        return self._table.read()

    def save_tasks(self, candidates: DataFrame) -> DataFrame:
        """Append and return the candidates whose result row has no task yet."""
        existing_tasks = filter_by_values(
            self.tasks(), candidates.select(RESULT_ID).distinct(), RESULT_ID
        )
        return self.add(find_new_tasks(candidates, existing_tasks))

    def add(self, new_tasks: DataFrame) -> DataFrame:
        """Append and return tasks. The caller must ensure that they are new."""
        return self._table.append(new_tasks.withColumn("created_at", utc_now()))
