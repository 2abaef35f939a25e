"""Write streams to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import Table
from playmart.storage.warehouse import Batch, Warehouse


def start_stream(
    warehouse: Warehouse,
    target: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    trigger_interval: str | None = None,
    memory: Table | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch. Without ``trigger_interval``, process the available data and stop.

    On restart, Spark replays the last micro-batch with the same batch ID. ``write_batch`` receives
    that ID as a ``Batch``, so tables that have already committed it skip the write. The checkpoint is
    stored in the warehouse under the target's table ID, so dropping the target restarts the stream
    from scratch and also resets ``memory``, the job's state table.
    """
    if memory is not None:
        if not warehouse.exists(target):
            warehouse.drop(memory)
        warehouse.create(memory)
    warehouse.create(target)
    query_name = f"{target.name}-{warehouse.state(target).table_id}"
    return (
        stream_df.writeStream.queryName(query_name)
        .outputMode(mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{query_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, Batch(f"stream {query_name}", batch_id)
            )
        )
        .start()
    )
