"""Keep a prepared indicator table current from raw extract files arriving as a stream.

The raw extract folder is read with Structured Streaming (explicit schema, file
source). Every micro-batch is handled in ``foreachBatch``:

1. rows that cannot be placed in a cell are committed to the quarantine table,
   with their reasons;
2. the valid rows are reduced to the latest revision per cell (the same plan as
   the batch preparation) and committed to the prepared table as a *delta*
   tagged with the batch number;
3. every ``compact_every`` batches the deltas are folded into the years they touch.

Reading the table (``plans.prepare.read_prepared``) keeps, per cell, the row with
the latest (published_at, record_id) over the base and its deltas. The merge is
idempotent and order-free, so:

- a late row never overwrites a newer revision, whatever the arrival order;
- re-delivered rows change nothing;
- a batch replayed after a failure (same batch number, same files, as the
  checkpoint guarantees) commits the same candidates again, which the merge
  absorbs: nothing is lost or applied twice.

The checkpoint records which files each batch read, so a stopped job restarted
on the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nutriscope.operators.pairs import broadcast_if_small
from nutriscope.plans import prepare
from nutriscope.sources import schemas, versioned


def start_prepare_stream(
    spark: SparkSession,
    source_dir: str,
    codes: DataFrame,
    indicator: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the streaming preparation of ``source_dir`` into ``table``.

    ``available_now`` processes what has arrived and stops; otherwise the query
    runs every ``processing_time`` (default 1 minute). ``after_batch`` is called
    with the batch number once its commits are written (for progress reporting).
    """
    source = f"{indicator}_raw"
    lookup = broadcast_if_small(codes.select("code", "name"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = prepare.prepare_indicator(batch, lookup, indicator, keep_revision=True)
        # The two commits run as concurrent jobs. Each reads the batch's files: rows held in memory
        # take many times their room, so a task would read that much more.
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [
                pool.submit(versioned.commit, prepare.quarantine_rows(batch, source), quarantine, "delta", (), batch_id),
                pool.submit(versioned.commit, candidates, table, "delta", ("Year",), batch_id),
            ]
            for future in done:
                future.result()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, table, indicator)
        if after_batch is not None:
            after_batch(batch_id)

    reader = spark.readStream.schema(schemas.RAW_EXTRACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.queryName(f"prepare_{indicator}_stream").start()


def compact(spark: SparkSession, table: str, indicator: str) -> None:
    """Fold the deltas of ``table`` into its years; those without a delta keep their files."""
    state = versioned.current_state(spark, table)
    if not state.deltas:
        return
    schema = prepare.stored_schema(indicator)
    years = versioned.years_of(versioned.read_state(spark, versioned.State([], state.deltas), schema))
    rows = versioned.read_state(spark, state, schema)
    stored = versioned.years_of(versioned.read_state(spark, state._replace(deltas=[]), schema)) if state.folders else set()
    merged = prepare.latest_stored(rows.where(F.col("Year").isin(years)), indicator)
    versioned.commit_years(merged.select(*[f.name for f in schema.fields]), table, years, stored)


def run_prepare_stream(
    spark: SparkSession,
    source_dir: str,
    codes: DataFrame,
    indicator: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    **options,
) -> DataFrame:
    """Process everything that has arrived in ``source_dir`` and return the prepared table."""
    query = start_prepare_stream(
        spark, source_dir, codes, indicator, table, quarantine, checkpoint, available_now=True, **options
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return prepare.read_prepared(spark, table, indicator)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined rows of all batches, each (source, record_id, reason) once."""
    rows = versioned.read_current(spark, quarantine, schemas.QUARANTINE, with_deltas=True)
    return rows.dropDuplicates(["source", "record_id", "reason"])
