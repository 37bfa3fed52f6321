"""Web archives stored as seekable Zstandard bundles, with an index for random access to records.

An archive is a directory. ``bundles`` contains ``.warc.zst`` files, which group whole records into
independent frames listed in a footer. ``index`` is a Parquet table that maps each record id to a
bundle, a frame and an offset within that frame. Reading a record decompresses only one frame.

Each task attempt writes bundles under unique names, and a bundle is only part of the archive if it
is referenced by the index, which Spark commits last. A failed or retried task can therefore leave
an orphan file, but never a missing or duplicate record. Tasks open bundles through PyArrow's file
systems.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickhouse.llm.seekable_zstd import FrameReader, FrameWriter
from wickhouse.llm.text import encode_utf8
from wickhouse.llm.warc_records import format_record, parse_record
from wickhouse.storage.files import hadoop_path, join_path, make_folder
from wickhouse.storage.scratch import materialize

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)

# Number of rows converted to Python objects at a time.
_SLICE_ROWS = 256


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield from batch.slice(start, _SLICE_ROWS).to_pylist()


def _bundle_folder_uri(spark: SparkSession, archive_dir: str) -> str:
    """Return the fully qualified bundle directory URI, so tasks resolve it as the driver does."""
    file_system, path = hadoop_path(spark, join_path(archive_dir, "bundles"))
    return file_system.makeQualified(path).toUri().toASCIIString()


@contextmanager
def _open_atomic_bundle(folder_uri: str) -> Iterator[tuple[str, BinaryIO]]:
    """Open a bundle at a temporary path and rename it once the write succeeds."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    name = f"{uuid.uuid4().hex}.warc.zst"
    temp_path = join_path(folder, f".{name}.open")
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        yield name, sink
    file_system.move(temp_path, join_path(folder, name))


def _record_id(content_hash: Column) -> Column:
    """Derive a version 8 UUID from the page id, URL and content hash."""
    hex_digest = F.sha2(F.to_json(F.struct("page_id", "url", content_hash)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _assign_record_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id``, and an ``original_id`` if it is a revisit."""
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    page_id = F.col("page_id").cast("long").alias("page_id")
    captures = pages.select(page_id, "url", encode_utf8("html").alias("payload"))
    captures = captures.select("*", content_hash).withColumn(
        "record_id", _record_id(F.col("content"))
    )

    sort_key = F.struct(
        F.col("page_id").isNull().alias("anonymous"), "page_id", "record_id"
    )
    candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    page_hashes = materialize(
        candidates.select("content", sort_key.alias("page")), "page-contents"
    )
    originals = (
        page_hashes.groupBy("content")
        .agg(F.min("page").record_id.alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    revisits = (
        page_hashes.join(materialize(originals, "original-pages"), "content")
        .select("page.record_id", "original_id")
        .where(F.col("record_id") != F.col("original_id"))
        .distinct()
    )
    return captures.drop("content").join(
        materialize(revisits, "revisits"), "record_id", "left"
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id (nulls last) becomes the response record and the rest become revisit records. A null ``html``
    is written as an empty payload. Characters not allowed in a URI are percent-encoded, and an empty
    URL reads back as null. Duplicate rows produce duplicate records. Other columns are ignored, and
    empty input produces an archive with no bundles. Records are timestamped with ``captured_at``,
    which defaults to the current time.
    """
    spark = pages.sparkSession
    make_folder(spark, join_path(archive_dir, "bundles"))
    folder_uri = _bundle_folder_uri(spark, archive_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = _iter_rows(batches)
        for first in captures:
            with _open_atomic_bundle(folder_uri) as (name, sink):
                writer, entries = FrameWriter(sink, frame_bytes), []
                for capture in chain([first], captures):
                    record = format_record(**capture, date=date)
                    ids = capture["record_id"], capture["page_id"]
                    entries.append((*ids, name, *writer.add(record), len(record)))
                    if len(entries) == _SLICE_ROWS:
                        yield pa.record_batch(list(zip(*entries)), INDEX_SCHEMA)
                        entries.clear()
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()
            if entries:
                yield pa.record_batch(list(zip(*entries)), INDEX_SCHEMA)

    index = _assign_record_ids(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(join_path(archive_dir, "index"))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index, which stores the location of each record."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        join_path(archive_dir, "index")
    )


def read_records(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for the given :func:`read_index` rows, loading only the frames they need.

    Payloads are verified against their digests. A revisit has a null ``payload``; its
    ``original_id`` references the record that contains it.
    """
    folder_uri = _bundle_folder_uri(entries.sparkSession, archive_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(folder_uri)
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with file_system.open_input_file(join_path(folder, bundle)) as source:
                reader = FrameReader(source)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame)
                    byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        parse_record(content[offset : offset + length])
                        for offset, length in byte_ranges
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # An explicit count stops AQE from coalescing partitions that are small but costly to process.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )
