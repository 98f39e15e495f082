"""Starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "complete",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}``); by default Spark triggers as soon
    as the previous batch ends.
    """
    writer = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_console(df: DataFrame, checkpoint: str, mode: str = "complete", rows: int = 50) -> StreamingQuery:
    """Print every trigger's result to the console, untruncated."""
    return (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", False)
        .option("numRows", rows)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def run_available(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "complete",
) -> None:
    """Process everything available now, in as many triggers as the source needs, then stop."""
    query = start(df, sink, checkpoint, mode, trigger={"availableNow": True})
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
