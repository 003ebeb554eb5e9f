"""Indexed WARC archives: writes return each record's location, and reads fetch only the selected byte ranges.

The index is an ordinary table. Filter or join it to select records, then pass the result to `read_records`.
Tasks open archives through PyArrow, so they can be stored on a shared mount, HDFS or an object store.
"""

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tagtide.llm.rows import deduplicate_by_id, anti_join_ids
from tagtide.llm.warc_format import Record, decode, encode, scan
from tagtide.operators.joins import skew_safe_join
from tagtide.session import get_shuffle_partitions
from tagtide.sources.files import Location
from tagtide.workspace import checkpoint_with_count, scratch_table, write_table

_BATCH_ROWS = 5_000
_BATCH_BYTES = 8 * 2**20

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_METADATA_FIELDS,
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new directory and return the stored index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the minimum ID becomes the
    response record and the others become revisit records. The index holds each record's `file`, `offset`, `length` and
    `url`, its payload's SHA-256 and size, and for revisits the original page ID in `refers_to`. Files roll over once
    they reach `file_bytes`. Records are timestamped with `fetched_at`, which defaults to now. Files are staged under
    hidden names until the stored index lists them, so failed tasks leave no visible duplicates.

    Each page is a single record regardless of size. Null HTML becomes an empty payload, and null URLs round-trip as
    null. Rows with a null ID are dropped, and the rest are deduplicated by ID. Other columns are ignored, and empty
    input produces an empty index.
    """
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id"
    )
    page_payloads = pages.select(
        "page_id",
        "url",
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    revisits, revisit_count = checkpoint_with_count(
        _find_revisits(page_payloads.where(col("payload_bytes") >= min_revisit_bytes))
    )
    responses = anti_join_ids(
        page_payloads, "page_id", revisits.select("page_id"), revisit_count
    )
    # PyArrow would resolve a path without a scheme to each executor's local disk, not the cluster's filesystem.
    base_uri = Location(pages.sparkSession, directory).address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_row_to_record(row) for row in _iter_rows(batches))
        for first_record in records:
            yield from _to_record_batches(
                _write_file(
                    chain([first_record], records), base_uri, warc_date, file_bytes
                ),
                _INDEX_SCHEMA,
            )

    index = responses.unionByName(revisits, allowMissingColumns=True).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index = write_table(index, f"{directory}/index")
    index.where(col("offset") == 0).select("file").foreach(
        lambda row: _commit_file(row.file)
    )
    return index


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the index that `write_archives` stored in `directory`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{directory}/index"
    )


def index_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Build an index for unindexed `.warc.gz` files by scanning each once. Callers should save it for later reads."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _to_record_batches(_scan_file(row["file_path"]), _INDEX_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(directory)
    )
    # Unlike the `path` column, `_metadata.file_path` is a valid URI with spaces escaped.
    return files.select("_metadata.file_path").mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(
    selected_entries: DataFrame, max_gap: int = 2**16, max_read: int = 2**23
) -> DataFrame:
    """Read and parse the record for each index row. `payload` is populated for responses and null for revisits.

    Rows are range-partitioned evenly across tasks and sorted by file and offset. Records at most `max_gap` bytes apart
    are coalesced into one read of at most `max_read` bytes, unless a single record is larger. The job fails if a
    record is corrupt or its payload does not match the digest in the index.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri, entries in groupby(_iter_rows(batches), itemgetter("file")):
            yield from _to_record_batches(
                _read_file(file_uri, coalesce_reads(entries, max_gap, max_read)),
                _RECORD_SCHEMA,
            )

    return (
        selected_entries.select("file", "offset", "length", "payload_digest")
        # Set the partition count explicitly, or AQE would coalesce partitions by index size rather than record size.
        .repartitionByRange(
            get_shuffle_partitions(selected_entries.sparkSession), "file", "offset"
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_pages(index: DataFrame, selected_entries: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for the selected index rows. Payloads shared by revisits are read only once."""
    requested_pages = selected_entries.select(
        "page_id", "url", coalesce("refers_to", "page_id").alias("holder")
    )
    response_entries = index.join(
        requested_pages.select(col("holder").alias("page_id")).distinct(),
        "page_id",
        "left_semi",
    )
    payloads = (
        read_records(response_entries)
        .select("page_id", col("payload").cast("string"))
        .toDF("holder", "html")
    )
    # Page size is unbounded, so never broadcast the payloads, even if there are few rows.
    return skew_safe_join(
        requested_pages, payloads, ["holder"], at_most=sys.maxsize
    ).select("page_id", "url", "html")


def coalesce_reads(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group a file's index rows, sorted by `offset`, so that each group can be fetched with a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a lower ID.

    Digests are shuffled instead of payloads, and are partially aggregated on the map side first.
    """
    digests = scratch_table(
        pages.withColumn("payload_digest", sha2("payload", 256)).drop("payload")
    )
    digest_counts = digests.groupBy("payload_digest").agg(
        F.min("page_id").alias("page_id"), count("*").alias("pages")
    )
    originals = digests.join(
        digest_counts.where(col("pages") > 1).select("page_id"), "page_id"
    ).select(
        "payload_digest",
        col("page_id").alias("refers_to"),
        col("url").alias("refers_to_url"),
    )
    return skew_safe_join(digests, originals, ["payload_digest"]).where(
        col("page_id") != col("refers_to")
    )


def _row_to_record(row: dict) -> Record:
    if row["refers_to"] is not None:
        return Record(**row, record_type="revisit")
    return Record(
        **row | {"payload_digest": hashlib.sha256(row["payload"]).hexdigest()},
        record_type="response",
    )


def _write_file(
    records: Iterator[Record], base_uri: str, warc_date: str, file_bytes: int
) -> Iterator[dict]:
    """Write one archive to a hidden staging path and yield index rows that reference its final path."""
    file_uri = f"{base_uri}/archives/{uuid.uuid4().hex}.warc.gz"
    fs, path = _resolve_filesystem(file_uri)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(
        _staging_path(path), compression=None, buffer_size=2**20
    ) as archive:
        for record in records:
            gzip_member = encode(record, warc_date)
            metadata = {name: getattr(record, name) for name in _METADATA_FIELDS}
            yield {
                "file": file_uri,
                "offset": archive.tell(),
                "length": len(gzip_member),
                **metadata,
            }
            archive.write(gzip_member)
            if archive.tell() >= file_bytes:
                break


def _resolve_filesystem(file_uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path, mapping Hadoop's `s3a` and `s3n` schemes to `s3`."""
    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", file_uri))


def _commit_file(file_uri: str) -> None:
    fs, path = _resolve_filesystem(file_uri)
    if not fs.get_file_info(path).is_file:
        fs.move(_staging_path(path), path)


def _staging_path(path: str) -> str:
    directory, name = posixpath.split(path)
    return f"{directory}/.{name}.open"


def _scan_file(file_uri: str) -> Iterator[dict]:
    fs, path = _resolve_filesystem(file_uri)
    with fs.open_input_stream(path, compression=None) as archive:
        for offset, length, record in scan(archive):
            yield {
                "file": file_uri,
                "offset": offset,
                "length": length,
                **_record_to_dict(record),
            }


def _read_file(file_uri: str, read_groups: Iterable[list[dict]]) -> Iterator[dict]:
    fs, path = _resolve_filesystem(file_uri)
    with fs.open_input_file(path) as archive:
        for group in read_groups:
            start = group[0]["offset"]
            buffer = memoryview(archive.read_at(_end_offset(group[-1]) - start, start))
            for entry in group:
                row = _record_to_dict(
                    decode(buffer[entry["offset"] - start : _end_offset(entry) - start])
                )
                if row["payload_digest"] != entry["payload_digest"]:
                    raise ValueError(
                        f"The record at offset {entry['offset']} of {file_uri} is not the one in the index."
                    )
                yield row


def _record_to_dict(record: Record) -> dict:
    """Convert a record to a dict. If it has a payload, recompute the digest rather than trusting the header."""
    if record.payload is None:
        return vars(record)
    return vars(record) | {"payload_digest": hashlib.sha256(record.payload).hexdigest()}


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
