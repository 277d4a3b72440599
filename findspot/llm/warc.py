"""Write web pages to ZIP-packaged WARC archives, and read their records without extracting the archives.

Packages follow the WACZ layout: WARC files are stored uncompressed under ``archive/``, with each
record gzipped separately, and CDXJ files under ``indexes/`` hold each record's location. The reader adds
the index offsets to the member offsets from the ZIP central directory and fetches only those byte ranges,
so many tasks can read one large package in parallel.

Tasks access files through ``pyarrow.fs``, so paths must be accessible from every executor.
"""

from __future__ import annotations

import hashlib
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import basename, dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from findspot.llm.arrays import MAX_BATCH_BYTES, rebatch_by_text_size
from findspot.llm.inputs import deduplicate_by_id, to_utf8_bytes
from findspot.llm.zip_directory import STORED, CorruptArchiveError, list_members
from findspot.operators.joins import lookup_join
from findspot.sources.files import exists, qualify_path
from findspot.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000

_WARC_NAME = "data.warc.gz"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_LOCATION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def _resolve(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which is a URI without percent-encoding, to a filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, ":/@") if ":/" in path else path)


def _serialize_record(page: Mapping, captured_at: datetime) -> bytes:
    """Serialize a page as a response record, or as a revisit record that omits the payload and refers to the original."""
    payload = page["text"]
    original_id = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{page['page_id']}>",
        "WARC-Date": captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{original_id}>",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _save_package(path: str, records: bytes, index: list[str]) -> pa.RecordBatch:
    """Write a package to a unique temporary path and rename it, so that a retried task leaves one complete file."""
    members = {
        f"archive/{_WARC_NAME}": records,
        "indexes/index.cdxj": "".join(sorted(index)).encode(),
    }
    resources = [
        {
            "name": basename(name),
            "path": name,
            "bytes": len(data),
            "hash": f"sha256:{hashlib.sha256(data).hexdigest()}",
        }
        for name, data in members.items()
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as writer:
        for name, data in {**members, "datapackage.json": json.dumps(manifest)}.items():
            writer.writestr(zipfile.ZipInfo(name), data)
    fs, target_path = _resolve(path)
    fs.create_dir(dirname(target_path))
    temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(package.getvalue())
    fs.move(temp_path, target_path)
    return pa.record_batch({"path": [path], "records": [len(index)]})


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    captured_at: datetime,
    package_bytes: int,
) -> Iterator[pa.RecordBatch]:
    path_prefix = f"{folder}/part-{TaskContext.get().partitionId():05}"
    timestamp = captured_at.strftime("%Y%m%d%H%M%S")
    records, index, file_number = bytearray(), [], 0
    for page in (
        page for batch in rebatch_by_text_size(batches) for page in batch.to_pylist()
    ):
        page["url"] = (
            quote(page["url"], _URL_SAFE_CHARS) or f"{_PAGE_URN}{page['page_id']}"
        )
        record = zlib.compress(_serialize_record(page, captured_at), 1, _GZIP_WBITS)
        entry = {
            "url": page["url"],
            "filename": _WARC_NAME,
            "offset": len(records),
            "length": len(record),
        }
        index.append(f"{page['url'].lower()} {timestamp} {json.dumps(entry)}\n")
        records += record
        if len(records) >= package_bytes:
            yield _save_package(f"{path_prefix}-{file_number:05}.wacz", records, index)
            records = bytearray()
            index = []
            file_number = file_number + 1
    if index:
        yield _save_package(f"{path_prefix}-{file_number:05}.wacz", records, index)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, original`` for each page that duplicates the payload of a page with a larger id."""
    large_pages = pages.where(F.length("text") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", F.unhex(F.sha2("text", 256)).alias("digest")),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests,
        materialize(groups.where("copies > 1"), "copied"),
        ["digest"],
        spread_by=["page_id"],
    )
    return materialize(
        duplicates.where("page_id != original").select("page_id", "original"),
        "revisits",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = _UNKNOWN_TIME,
    package_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder, and return each package's ``path, records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id becomes a response record and the rest become revisits.
    The record id is ``urn:page:<page_id>``, which is also the fallback for a null or empty URL. Characters
    that are invalid in URLs are percent-encoded. Nothing is written if the input is empty.
    """
    if exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("text"),
    )
    pages = deduplicate_by_id(pages, "page_id", "text", "url")
    pages = lookup_join(
        pages,
        _find_revisits(pages, min_revisit_bytes),
        ["page_id"],
        "left",
        spread_by=["page_id"],
    )
    folder = qualify_path(pages.sparkSession, folder)
    write = partial(
        _write_partition,
        folder=folder,
        captured_at=captured_at.astimezone(UTC),
        package_bytes=package_bytes,
    )
    return materialize(
        pages.mapInArrow(write, "path string, records bigint"), "packages"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package in a folder."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(folder)
        .select("path")
    )


def _repartition_for_io(df: DataFrame, *keys: Column) -> DataFrame:
    """Repartition with an explicit count. Spark cannot see the I/O cost per row and would otherwise coalesce partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _open_archive(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve(path)
    return fs.open_input_file(fs_path)


def _gunzip(data: bytes) -> bytes:
    """Decompress one or more gzip members. Non-gzip data is returned unchanged."""
    parts = []
    while data.startswith(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            parts.append(decompressor.decompress(data))
        except zlib.error as error:
            raise CorruptArchiveError(f"a gzip member is corrupt: {error}") from error
        if not decompressor.eof:
            raise CorruptArchiveError("a gzip member is cut off")
        data = decompressor.unused_data
    return b"".join(parts) + data


def _iter_index_entries(path: str, archive: pa.NativeFile) -> Iterator[dict]:
    members = list_members(archive)
    stored_ranges = {
        member.name.removeprefix("archive/"): (member.data_offset(archive), member.size)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if member.name.startswith("indexes/") and ".cdx" in member.name
    ]
    if not indexes:
        raise CorruptArchiveError("there is no CDXJ index")
    for line in (
        line for index in indexes for line in _gunzip(index.read(archive)).splitlines()
    ):
        if line and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[2])
            start, size = stored_ranges.get(entry["filename"], (0, -1))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= size - length:
                raise CorruptArchiveError(
                    f"no stored member {entry['filename']} holds the record at {offset}"
                )
            yield {
                "path": path,
                "offset": start + offset,
                "length": length,
                "url": entry.get("url"),
            }


def _locate_partition_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_archive(path) as archive:
            try:
                yield pa.RecordBatch.from_pylist(
                    list(_iter_index_entries(path, archive)), _LOCATION_SCHEMA
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


def locate_records(packages: DataFrame) -> DataFrame:
    """Return ``path, offset, length, url`` for every indexed record, reading only ZIP directories and indexes.

    Filter the result to read a subset of records. A corrupt package fails the job with its path in the error.
    """
    paths = _repartition_for_io(
        packages.select("path").dropna(), F.col("path")
    ).distinct()
    return paths.mapInArrow(
        _locate_partition_records, from_arrow_schema(_LOCATION_SCHEMA)
    )


def _parse_record(data: bytes) -> dict:
    header, _, body = _gunzip(data).partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" <>")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("there is no whole WARC record")
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }


def _read_partition_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for path, locations in groupby(
        (location for batch in batches for location in batch.to_pylist()),
        itemgetter("path"),
    ):
        with _open_archive(path) as archive:
            for location in locations:
                try:
                    records.append(
                        _parse_record(
                            archive.read_at(location["length"], location["offset"])
                        )
                    )
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(
                        f"{path} at {location['offset']}: {error}"
                    ) from error
                batch_bytes += len(records[-1]["payload"]) + location["length"]
                if batch_bytes >= 4 * MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(locations: DataFrame, bytes_per_range: int = 4 << 20) -> DataFrame:
    """Read ``record_id, record_type, url, date, refers_to, payload`` for the records found by :func:`locate_records`.

    The payload is the HTTP message body, so it is empty for revisit records. Records are partitioned
    into byte ranges of size ``bytes_per_range`` and read in file order.
    """
    range_id = F.floor(F.col("offset") / bytes_per_range)
    partitioned = _repartition_for_io(
        locations.select("path", "offset", "length"), F.col("path"), range_id
    )
    return partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        _read_partition_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`, or return null for any other id."""
    return F.regexp_extract(record_id, rf"^{_PAGE_URN}(-?\d+)$", 1).try_cast("bigint")
