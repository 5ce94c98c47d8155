"""Alerts for revisions that move an estimate into another level band, from extracts read as a stream.

Each micro-batch adds its raw records to a table of records, tagged with the batch number. Alerts
follow from the history of all records (see ``plans.history``), which takes them in the order they
were loaded and counts a repeated record once. So neither the cut into batches nor a batch replayed
after a failure changes them, and a late record may still correct what an earlier batch showed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nutriscope.plans import history
from nutriscope.sources import schemas, versioned


def start_record_stream(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add what has arrived in ``source_dir`` to the records in ``table``, then stop.

    The checkpoint remembers which files were read, so a restarted job goes on where it stopped.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(batch, table, "delta", batch=batch_id)

    reader = spark.readStream.schema(schemas.RAW_EXTRACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source_dir).writeStream.foreachBatch(add)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def level_alerts(spark: SparkSession, table: str, codes: DataFrame, indicator: str) -> DataFrame:
    """Every revision among the streamed records that moved an estimate into another level band."""
    records = versioned.read_current(spark, table, schemas.RAW_EXTRACT, with_deltas=True)
    return history.level_changes(history.estimate_history(records, codes, indicator, ends=False))


def run_alert_stream(
    spark: SparkSession,
    source_dir: str,
    codes: DataFrame,
    indicator: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read everything that has arrived in ``source_dir`` and return the alerts so far."""
    query = start_record_stream(spark, source_dir, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return level_alerts(spark, table, codes, indicator)
