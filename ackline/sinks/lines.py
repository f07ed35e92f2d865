"""Per-message handlers that format each message as a line of text."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from ackline.journal import resolve_location
from ackline.session import require_unambiguous_path

LINE_PREFIX = "Data : "
BUFFER_BYTES = 2**20


def data_line(message: Row) -> str:
    """Return the message data prefixed with ``LINE_PREFIX``."""
    return LINE_PREFIX + message.data


def print_line(message: Row) -> None:
    """Print the formatted message to the executor's stdout."""
    print(data_line(message), flush=True)


class LineRecorder:
    """A ``foreach`` writer that records message IDs and lines, one file per batch and partition.

    Each file is renamed to its final path when its task ends, before the batch commits. A retried
    task produces the same file, so each message is recorded exactly once. Use a separate directory
    per checkpoint or run. If ``formatter`` raises, the message is recorded without a line.
    """

    def __init__(
        self, location: str, formatter: Callable[[Row], str] = data_line
    ) -> None:
        self._render = formatter
        self._location = location
        self._files, self._folder = resolve_location(location)
        self._files.create_dir(self._folder)

    def open(self, partition_id: int, batch_no: int) -> bool:
        """Open a temporary file that readers ignore until it is committed."""
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._final = f"{self._folder}/batch-{batch_no}-part-{partition_id}.json"
        self._stream = self._files.open_output_stream(
            self._draft, buffer_size=BUFFER_BYTES
        )
        return True

    def process(self, message: Row) -> None:
        """Write one message as a JSON line."""
        record = {"messageId": message.messageId}
        try:
            record["line"] = self._render(message)
        finally:
            self._stream.write(f"{json.dumps(record)}\n".encode())

    def close(self, error: BaseException | None) -> None:
        """Commit the file, or discard it if the task failed or an earlier attempt committed."""
        self._stream.close()
        if error is None and not self._files.get_file_info(self._final).is_file:
            self._files.move(self._draft, self._final)
        else:
            self._files.delete_file(self._draft)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed records."""
        require_unambiguous_path(spark, self._location)
        reader = spark.read.schema("messageId string, line string")
        return reader.json(self._location, mode="FAILFAST")
