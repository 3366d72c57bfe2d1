"""A `foreachBatch` sink that applies each micro-batch to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.outputs import Output

BatchUpdateFn = Callable[[Output, DataFrame], None]


def start_incremental_sink(
    stream_df: DataFrame,
    location: str,
    update_fn: BatchUpdateFn,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `stream_df` to the output at `location`, resuming from its checkpoint.

    Writes made by `update_fn` are committed together with the batch ID, so a replayed batch is skipped.
    The streaming checkpoint is stored inside the output, since neither is valid without the other.
    The query stops once it has caught up, unless a `trigger_interval` such as `10 minutes` is given.
    """
    output = Output(stream_df.sparkSession, location)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = output.notes.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            update_fn(output, batch_df)
            output.commit(batch_id=batch_id)
        elif batch_id != last_batch_id:
            raise RuntimeError(
                f"{location} holds batch {last_batch_id}, but the stream's progress is at batch {batch_id}."
            )

    writer = stream_df.writeStream.foreachBatch(apply_batch_once).option(
        "checkpointLocation", f"{output.path}/_progress"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
