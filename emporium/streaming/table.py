"""Stored tables that streaming queries keep current.

Every micro-batch adds a small Parquet folder with its number to a ``ChangingTable``. A batch that Spark
replays after a failure has a number that is known or was never completed, so nothing is lost or
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emporium.sources.changes import ChangingTable


def keep_current(updates: DataFrame, table: ChangingTable, checkpoint: str, available_now: bool = True,
                 output_mode: str = "update", reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Start a query that writes every micro-batch, reduced by ``reduce``, into the table."""
    writer = (updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: table.write(reduce(batch), number)))
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "10 seconds"})).start()
