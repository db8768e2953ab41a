"""Run a streaming query over all currently available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerscope.scale.scratch import scratch_scope
from ledgerscope.stores.workspace import Workspace


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Call ``handler`` with each available micro-batch and its idempotency token.

    The token is stable across replays. A batch's intermediate tables are deleted as soon as it
    finishes.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep tokens unique.
        query_id = workspace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(workspace.spark):
            handler(batch, f"{query_id}/{batch_id}")

    writer = stream.writeStream.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )
    writer.trigger(availableNow=True).foreachBatch(
        process_batch
    ).start().awaitTermination()
