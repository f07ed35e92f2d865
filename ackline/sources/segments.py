"""Task-level readers for topic segment files: Parquet footers and row ranges as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ackline.functions.clock import SECOND_US
from ackline.journal import resolve_location

# Maps each envelope column to its source column in storage.
ENVELOPE_TO_STORED_COLUMNS = {
    "messageId": "message_id",
    "data": "payload",
    "publishTime": "publish_time",
}

# Arrow batches hold up to BATCH_ROWS rows, or fewer if that would exceed about BATCH_BYTES.
BATCH_ROWS = 4096
BATCH_BYTES = 16 * 2**20


def count_rows(uri: str) -> int:
    """Return a file's row count from its Parquet footer."""
    with _open(uri) as parquet:
        return parquet.metadata.num_rows


def topic_and_rows(uri: str) -> tuple[str, int]:
    """Return the topic name and row count of a file written by a publisher."""
    with _open(uri) as parquet:
        first_batch = next(
            parquet.iter_batches(1, row_groups=[0], columns=["topic_name"])
        )
        return first_batch["topic_name"][0].as_py(), parquet.metadata.num_rows


def read_envelopes(
    uri: str,
    first_row: int,
    end_row: int,
    columns: Sequence[str] = tuple(ENVELOPE_TO_STORED_COLUMNS),
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the envelope ``columns`` for rows in ``[first_row, end_row)``."""
    for messages in read_rows(
        uri, first_row, end_row, [ENVELOPE_TO_STORED_COLUMNS[name] for name in columns]
    ):
        yield to_envelopes(messages, columns)


def read_rows(
    uri: str, first_row: int, end_row: int, columns: Sequence[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the stored ``columns`` (default: all) for rows in ``[first_row, end_row)``.

    Only the overlapping row groups and the requested columns are read.
    """
    with _open(uri) as parquet:
        group_end = 0
        for group_index in range(parquet.num_row_groups):
            group = parquet.metadata.row_group(group_index)
            row_offset, group_end = group_end, group_end + group.num_rows
            if group_end <= first_row or not group.num_rows:
                continue
            n_rows = min(
                BATCH_ROWS, 1 + BATCH_BYTES * group.num_rows // group.total_byte_size
            )
            for batch in parquet.iter_batches(
                n_rows, [group_index], columns, use_threads=False
            ):
                batch_slice = batch[
                    max(first_row - row_offset, 0) : end_row - row_offset
                ]
                if len(batch_slice):
                    yield batch_slice
                row_offset += len(batch)
                if row_offset >= end_row:
                    return


def to_envelopes(
    messages: pa.RecordBatch, columns: Sequence[str] = tuple(ENVELOPE_TO_STORED_COLUMNS)
) -> pa.RecordBatch:
    """Convert stored messages to the requested envelope ``columns``."""
    converters = {
        "messageId": lambda ids: ids.cast(pa.string()),
        "data": decode_payloads,
        "publishTime": _to_epoch_seconds,
    }
    return pa.record_batch(
        {
            name: converters[name](messages[ENVELOPE_TO_STORED_COLUMNS[name]])
            for name in columns
        }
    )


def decode_payloads(payloads: pa.Array) -> pa.Array:
    """Decode payloads as UTF-8, replacing each maximal ill-formed subpart with U+FFFD.

    A valid batch is converted zero-copy. If the batch contains invalid UTF-8, only its non-ASCII
    payloads are decoded in Python.
    """
    payloads = payloads.cast(pa.binary())
    try:
        return payloads.cast(pa.string())
    except pa.ArrowInvalid:
        unvalidated = payloads.view(pa.string())
        non_ascii = pc.invert(pc.string_is_ascii(unvalidated))
        decoded = [
            raw.decode("utf-8", "replace")
            for raw in payloads.filter(non_ascii).to_pylist()
        ]
        return pc.replace_with_mask(
            unvalidated, non_ascii, pa.array(decoded, pa.string())
        )


def _open(uri: str) -> pq.ParquetFile:
    fs, path = resolve_location(unquote(uri))
    return pq.ParquetFile(path, filesystem=fs, coerce_int96_timestamp_unit="us")


def _to_epoch_seconds(times: pa.Array) -> pa.Array:
    return pa.array(
        times.cast(pa.timestamp("us")).cast(pa.int64()).to_numpy() // SECOND_US
    )
