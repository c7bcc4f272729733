"""Starting a stream and running it until it has read everything available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        on_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process every file available now, batch by batch, then stop.

    The checkpoint records which files and batches are done, so calling this
    again (after new files arrive, or after a crash) resumes where the last
    run stopped.  Long-running deployments start the same query with a
    processing-time trigger instead.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
