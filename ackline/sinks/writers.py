"""Helpers for ``foreachBatch`` functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchWriter = Callable[[DataFrame, int], object]

NON_STREAMING_WRITER_ID = "batch"


def get_writer_id(batch_df: DataFrame) -> str:
    """Return the id of the streaming query that is writing ``batch_df``.

    Query ids and batch numbers are both scoped to a checkpoint. Sinks track batch numbers per
    writer; otherwise they would drop batch 0 of a new checkpoint as a duplicate.
    """
    sc = batch_df.sparkSession.sparkContext
    return sc.getLocalProperty("sql.streaming.queryId") or NON_STREAMING_WRITER_ID


def is_duplicate_batch(record: dict | None, writer: str, batch_no: int) -> bool:
    """Return whether the sink's latest journal ``record`` shows the batch as already committed."""
    return record is not None and batch_no <= record["writers"].get(writer, -1)


def get_updated_writer_batches(
    record: dict | None, writer: str, batch_no: int
) -> dict[str, int]:
    """Return the last batch number per writer, updated to include this batch."""
    return {**(record["writers"] if record else {}), writer: batch_no}


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """Run several writers in order on each batch, caching it so the source is read only once."""

    def write(batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            for writer in writers:
                writer(batch_df, batch_no)
        finally:
            batch_df.unpersist()

    return write


def with_transform(
    transform: Callable[[DataFrame], DataFrame], writer: BatchWriter
) -> BatchWriter:
    """Wrap ``writer`` to apply ``transform`` to each batch before writing."""
    return lambda batch_df, batch_no: writer(transform(batch_df), batch_no)
