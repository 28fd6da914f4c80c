"""Running a streaming query to the end of its available input.

`availableNow` processes everything present at start in bounded
micro-batches and stops; the checkpoint makes a rerun continue where the
last one ended, without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from orchard.streaming.keyed_table import KeyedTable


def run_available(stream: DataFrame, checkpoint: str, mode: str = "update",
                  on_batch: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, fmt: str = "parquet") -> None:
    """Drive `stream` over all available input, then stop.

    Either `on_batch(batch_df, batch_id)` handles each micro-batch, or rows
    are appended to files at `sink_path` (the file sink is exactly-once).
    """
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if on_batch is not None:
        query = writer.foreachBatch(on_batch).start()
    else:
        query = writer.format(fmt).option("path", sink_path).start()
    query.awaitTermination()


def upsert_into(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that upserts each batch of updated rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
    return handle


def run_keyed_totals(stream_agg: DataFrame, keys, folder: str) -> DataFrame:
    """Run a streaming aggregate in update mode into a keyed table under
    `folder` and return the table's final contents."""
    table = KeyedTable(stream_agg.sparkSession, f"{folder}/table", keys)
    run_available(stream_agg, f"{folder}/checkpoint", "update", upsert_into(table))
    result = table.read()
    if result is None:
        return stream_agg.sparkSession.createDataFrame([], stream_agg.schema)
    return result
