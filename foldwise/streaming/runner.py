"""Write a stream to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from foldwise.session import cached, run_concurrently
from foldwise.sources.store import Outputs

# A callback that takes a micro-batch and its batch ID and writes part of the job's output.
Sink = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    outputs: Outputs,
    sinks: Sequence[Sink],
    mode: str = "append",
    interval: str | None = None,
) -> None:
    """Write each micro-batch to the sinks until all available input is processed.

    With an ``interval`` such as '1 minute', keeps polling for new input instead. The checkpoint is stored
    alongside the tables. On restart, Spark replays the unfinished batch with the same ID, and tables that
    already committed that ID skip it, so no data is lost or duplicated.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the batch even if every sink skips it: Spark commits state only for fully computed batches.
            batch_df.count()
            run_concurrently(
                outputs.spark,
                [lambda sink=sink: sink(batch_df, batch_id) for sink in sinks],
            )

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(write_batch)
    )
    query = writer.option(
        "checkpointLocation", f"{outputs.path}/stream_checkpoint"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
