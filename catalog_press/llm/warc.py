"""Write web pages to WARC archives with an index, and read selected records back by byte range.

The index is a Parquet table with each record's archive, offset, length, URL and digest. Readers filter or join it
like any table and fetch only the selected byte ranges. Executors access the archives through ``pyarrow.fs``, so
the folder must be on shared storage: a mounted file system, HDFS or an object store.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from catalog_press.llm.arrays import slice_by_size
from catalog_press.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    decode,
    encode,
    record_id,
)
from catalog_press.operators.skew import lookup_join
from catalog_press.sources.folders import Folder
from catalog_press.sources.shipping import ship_library

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to_record": pa.string(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_METADATA_FIELDS,
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})

_MEBIBYTE = 1024 * 1024
_MAX_CHUNK_BYTES = 8 * _MEBIBYTE
_BYTES_PER_READING_TASK = 32 * _MEBIBYTE
# Capped because an archive's index rows are buffered in memory until its final name is known.
_RECORDS_PER_ARCHIVE = 100_000


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1024 * _MEBIBYTE,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new folder, and return the index.

    The payload is the HTML in UTF-8, empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest ``page_id`` is written as a response and the others as revisits of it. Records are
    dated ``captured_at``, by default now. Completed archives are named by content hash, so a retried task
    overwrites its own output; only archives listed in the index are part of the result.

    Duplicate rows each get a record, and a null id sorts lowest. A null URL is read back as null; whitespace and
    non-ASCII characters are percent-encoded. Other columns are ignored, and an empty input writes no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    root = Folder(spark, folder)
    (root / "archives").make()

    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(col("page_id").cast("long"), "url", payload, sha1(payload))
    df = df.toDF("page_id", "url", "payload", "payload_digest")
    large_by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates = large_by_digest.agg(
        F.max("page_id").alias("response_page"), count("*").alias("pages")
    ).where("pages > 1")
    joined = lookup_join(df, duplicates.drop("pages"), ["payload_digest"], "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archives,
        folder=f"{root.path}/archives",
        date=date,
        archive_bytes=archive_bytes,
    )
    joined.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{root.path}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder written by ``write_warc``, with each ``archive`` expanded to its full path."""
    root = Folder(spark, folder).path
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{root}/index")
    return index.withColumn("archive", concat(lit(f"{root}/archives/"), "archive"))


def read_records(index: DataFrame, max_gap: int = 64 * 1024) -> DataFrame:
    """Read one record per row of ``archive``, ``offset`` and ``length``, skipping rows where any of them is null.

    Ranges are sorted, and those at most ``max_gap`` bytes apart are coalesced into one read. Every field comes
    from the archive itself, and a corrupt record fails the job. A revisit's ``payload`` is null.
    """
    ship_library(index.sparkSession)
    ranges = index.select("archive", "offset", "length").dropna()
    # Index rows are tiny compared to the records they point to, so their size must not set the partition count.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = ranges.repartition(
        num_partitions, "archive", floor(col("offset") / _BYTES_PER_READING_TASK)
    )
    sorted_ranges = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(
        partial(_read_ranges, max_gap=max_gap), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *fields: str) -> DataFrame:
    """Fill each revisit's ``fields`` from its response, and add that response's ``page_id`` as ``refers_to``.

    A revisit whose response is not in ``records`` gets nulls.
    """
    referenced_ids = (
        records.select("refers_to_record")
        .where("refers_to_record IS NOT NULL")
        .distinct()
    )
    responses = records.select(
        col("record_id").alias("refers_to_record"),
        struct("page_id", *fields).alias("own"),
    )
    responses = responses.join(
        referenced_ids, "refers_to_record", "left_semi"
    ).dropDuplicates(["refers_to_record"])
    joined = lookup_join(
        records,
        responses.withColumnRenamed("own", "_response"),
        ["refers_to_record"],
        "left",
    )
    is_revisit = col("record_type") == REVISIT
    resolved_cols = {
        name: when(is_revisit, col("_response")[name]).otherwise(col(name))
        for name in fields
    }
    return joined.withColumns(
        {**resolved_cols, "refers_to": col("_response.page_id")}
    ).drop("_response")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that nearby ones can be fetched in one read of bounded size."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > _MAX_CHUNK_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["payload"], _MAX_CHUNK_BYTES)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for first_page in pages:
        temp_path = f"{path}/{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha1()
        index_rows = []
        offset = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_MEBIBYTE
        ) as archive:
            for page in chain([first_page], pages):
                record = _build_record(**page)
                member = encode(record, len(page["payload"]), date)
                archive.write(member)
                content_hash.update(member)
                index_rows.append((offset, len(member), *record[:-1]))
                offset += len(member)
                if offset >= archive_bytes or len(index_rows) >= _RECORDS_PER_ARCHIVE:
                    break
        filename = f"{content_hash.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            [[filename] * len(index_rows), *map(list, zip(*index_rows))], _INDEX_SCHEMA
        )


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    payload_digest: str,
    response_page: int | None,
):
    warc_id = record_id(page_id, payload_digest)
    if response_page in (None, page_id):
        return Record(page_id, url, RESPONSE, warc_id, None, payload_digest, payload)
    return Record(
        page_id,
        url,
        REVISIT,
        warc_id,
        record_id(response_page, payload_digest),
        payload_digest,
        None,
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], max_gap: int
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for member in _members(batches, max_gap):
        records.append(decode(member))
        buffered_bytes += len(member) + len(records[-1].payload or b"")
        if buffered_bytes >= _MAX_CHUNK_BYTES:
            yield pa.record_batch([*map(list, zip(*records))], _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch([*map(list, zip(*records))], _RECORD_SCHEMA)


def _members(batches: Iterator[pa.RecordBatch], max_gap: int) -> Iterator[bytes]:
    index_rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for uri, archive_rows in groupby(index_rows, key=lambda row: row[0]):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as archive:
            for ranges in coalesce_ranges((row[1:] for row in archive_rows), max_gap):
                start = ranges[0][0]
                buffer = archive.read_at(max(map(sum, ranges)) - start, start)
                yield from (
                    buffer[offset - start : offset - start + length]
                    for offset, length in ranges
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
