"""Tests for WARC round trips and compatibility with Python's zipfile. The pages and corrupt data are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from findspot.llm import queries, warc
from findspot.llm.zip_directory import CorruptArchiveError, list_members
from findspot.sources.local import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id bigint, url string, html string"
RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: <urn:x>\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"


def build_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as writer:
        writer.comment = comment
        for name, data in members.items():
            writer.writestr(
                name,
                data,
                (
                    zipfile.ZIP_STORED
                    if name.startswith("archive/")
                    else zipfile.ZIP_DEFLATED
                ),
            )
    return buffer.getvalue()


def index_line(offset: int, length: int) -> bytes:
    return (
        b"urn:x 2020 "
        + json.dumps(
            {"filename": "é.warc", "offset": str(offset), "length": str(length)}
        ).encode()
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_list_members_ignores_eocd_signature_in_zip_comment(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "archive/é": b"stored" * 9,
        "archive/empty": b"",
        "archive/tiny": b"1",
        "indexes/a": b"deflated" * 99,
    }
    data = build_zip(members, b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in data) == zip64
    archive = pa.BufferReader(data)
    assert {
        member.name: member.read(archive) for member in list_members(archive)
    } == members


def test_empty_zip_has_no_members_and_truncated_or_corrupt_zip_raises():
    assert list_members(pa.BufferReader(build_zip({}))) == []
    valid_zip = build_zip({"archive/a": b"content"})
    for data in (
        b"",
        valid_zip[:-1],
        valid_zip[9:],
        valid_zip.replace(b"content", b"altered"),
    ):
        with pytest.raises(CorruptArchiveError):
            list_members(pa.BufferReader(data))[0].read(pa.BufferReader(data))


def test_archived_pages_query_round_trips_pages_and_resolves_revisits(spark, tmp_path):
    bodies = [
        *["é" * 500] * 3,
        *["a" * 999] * 2,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "\x1f\x8b",
        *EDGE_CASE_TEXTS,
        None,
    ]
    rows = [
        (page_id, [None, "", "http://é/ a\r\nX: y"][page_id % 3], html)
        for page_id, html in enumerate(bodies, start=-1)
    ]
    create_small_dataframe(spark, rows + rows[:2], PAGE_SCHEMA).selectExpr(
        "*", "1 AS text"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert collect_by_id(queries.archived_pages(spark, str(tmp_path))) == {
        page_id: (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 1) if page_id < 1 else ("response", None)),
        )
        for page_id, payload in payloads.items()
    }


def test_archives_are_valid_zip_files_and_support_single_record_reads(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark, [(n, f"http://x/{n}", f"<p>{n}</p>") for n in range(40)], PAGE_SCHEMA
    )
    output_dir = tmp_path / "a b%20"
    manifest_df = warc.write_archives(pages_df, str(output_dir), package_bytes=1000)
    assert (
        sum(collect_by_id(manifest_df).values()) == 40
        and manifest_df.count() == len(list(output_dir.iterdir())) > 4
    )
    records = b"".join(
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz"))
        for path in output_dir.iterdir()
    )
    assert records.count(b"WARC-Type: response") == 40

    locations_df = warc.locate_records(
        warc.list_archives(spark, str(output_dir))
    ).filter("url = 'http://x/7'")
    assert_rows_equal(
        warc.read_records(locations_df).select("record_id", "payload"),
        [("urn:page:7", b"<p>7</p>")],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_reads_third_party_archive_and_rejects_out_of_bounds_index(spark, tmp_path):
    def write_and_read_archive(name: str, index: bytes):
        members = {
            "archive/é.warc": b"skipped" + RESOURCE_RECORD,
            "indexes/index.cdx.gz": gzip.compress(b"!meta\n" + index),
        }
        (tmp_path / name).write_bytes(build_zip(members))
        return warc.read_records(
            warc.locate_records(warc.list_archives(spark, str(tmp_path / name)))
        )

    records_df = write_and_read_archive(
        "good.zip", index_line(7, len(RESOURCE_RECORD))
    ).select("record_type", "url", "payload")
    assert_rows_equal(records_df, [("resource", "urn:x", b"a\r\n\r\nb")])
    with pytest.raises(PythonException, match="bad.zip"):
        write_and_read_archive("bad.zip", index_line(8, len(RESOURCE_RECORD))).count()


def test_archived_pages_query_returns_no_rows_for_empty_input(spark, tmp_path):
    create_small_dataframe(spark, [], PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
