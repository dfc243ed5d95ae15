"""The ``warc`` data source: reads and writes web archives on any filesystem that PyArrow supports.

The reader plans partitions by file size. Filters on WARC header columns are pushed down: a record's headers are
parsed first, and its payload is decompressed and decoded only if they match.
Spark 4.1 reuses the filters last pushed into a Python source for every query on the same loaded DataFrame, so reload
the archives for each set of filters, as ``archives.read_archives`` does.

Read options: ``payloads`` (false returns headers only) and ``partitionBytes``.
Write options: ``compressionLevel`` (0 writes uncompressed files) and ``fileBytes``.
"""

from __future__ import annotations

import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from refrange.llm.frames import ship_library
from refrange.llm.warc_records import (
    encode_record,
    encode_headers,
    read_headers,
    read_records,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
# ``headers`` holds the remaining WARC headers. For HTTP messages, ``payload`` is the raw body as transmitted.
SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_line": pa.string(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BATCH_ROWS, _BATCH_BYTES = 2048, 8 << 20


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")``. Also enables filter pushdown for Python data sources in the session."""
    ship_library(spark.sparkContext)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        payloads = self.options.get("payloads", "true").lower() == "true"
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        return WarcReader(self.options["path"], schema.names, payloads, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never overwritten. Use the mode 'append'.")
        level = self.options.get("compressionLevel", 3)
        file_bytes = self.options.get("fileBytes", 128 << 20)
        return WarcWriter(self.options["path"], int(level), int(file_bytes))


@dataclass
class _FileGroup(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Reads the given ``columns`` of ``SCHEMA`` from one file, or from all archives under a directory."""

    def __init__(
        self, location: str, columns: list[str], payloads: bool, partition_bytes: int
    ) -> None:
        self._location = _to_absolute_location(location)
        self._payloads = payloads
        self._partition_bytes = partition_bytes
        self._schema = pa.schema(map(SCHEMA.field, columns))
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[_FileGroup]:
        """Bin-pack files into partitions of the target size, largest first. Files are never split."""
        filesystem, path = _resolve_filesystem(self._location)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                info
                for info in entries
                if info.is_file and info.path.endswith((".warc", ".warc.gz"))
            ]
        partitions, remaining_bytes = [], -1
        for file in sorted(files, key=lambda info: (-info.size, info.path)):
            if file.size > remaining_bytes:
                partitions.append(_FileGroup([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return partitions or [_FileGroup([])]

    def read(self, partition: _FileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _read_file(self, path: str) -> Iterator[dict[str, object]]:
        with io.BufferedReader(
            _resolve_filesystem(self._location)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for offset, headers, block in read_records(
                    file, lambda fields: self._payloads and self._wanted(fields)
                ):
                    if self._wanted(headers):
                        yield {
                            **_record_to_row(headers, block),
                            "file": path,
                            "offset": offset,
                        }
            except ValueError as error:
                raise ValueError(f"In {path}, {error}.") from error

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(_evaluate_filter(condition, headers) for condition in self._filters)


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes rows with a subset of the ``SCHEMA`` columns. Temp files are renamed only once all tasks succeed."""

    def __init__(self, location: str, level: int, file_bytes: int) -> None:
        self._location = _to_absolute_location(location)
        self._level = level
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FileGroup:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        records = (
            _row_to_record(row, self._level)
            for rows in slices
            for row in rows.to_pylist()
        )
        temp_paths = []
        for first_record in records:
            temp_paths.append(f"{output_dir}/{uuid.uuid4().hex}.draft")
            with filesystem.open_output_stream(
                temp_paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return _FileGroup(temp_paths)

    def commit(self, messages: list[_FileGroup | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        for temp_path in _get_temp_paths(messages):
            filesystem.move(
                temp_path,
                temp_path.removesuffix(".draft")
                + (".warc.gz" if self._level else ".warc"),
            )

    def abort(self, messages: list[_FileGroup | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._location)
        for temp_path in _get_temp_paths(messages):
            filesystem.delete_file(temp_path)


def _get_temp_paths(messages: list[_FileGroup | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _to_absolute_location(location: str) -> str:
    return location if ":/" in location else os.path.abspath(location)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in location:
        return fs.LocalFileSystem(), location
    # Spark's paths are not percent-encoded.
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *_FILTER_OPERATORS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return is_supported and ".".join(condition.attribute) in HEADER_COLUMNS


def _evaluate_filter(
    condition: datasource.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a filter with SQL null semantics: a comparison with a missing header returns ``None``."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = headers.get(HEADER_COLUMNS[condition.attribute[0]].lower())
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )


def _record_to_row(headers: dict[str, str], block: bytes | None) -> dict[str, object]:
    row: dict[str, object] = {
        name: headers.pop(header.lower(), None)
        for name, header in HEADER_COLUMNS.items()
    }
    del headers["content-length"]
    row["headers"] = headers
    if block is not None:
        stream = io.BytesIO(block)
        if block and str(row["content_type"]).startswith("application/http"):
            row["http_line"], row["http_headers"] = read_headers(stream)
        row["payload"] = stream.read()
    return row


def _row_to_record(row: dict, level: int) -> bytes:
    headers = {header: row.get(name) for name, header in HEADER_COLUMNS.items()} | dict(
        row.get("headers") or ()
    )
    http_head = (
        encode_headers(row["http_line"], dict(row.get("http_headers") or ()))
        if row.get("http_line")
        else b""
    )
    return encode_record(headers, http_head + (row.get("payload") or b""), level)
