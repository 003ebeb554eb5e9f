"""Exact round-trip tests for WARC archives. The pages and file corruption are synthetic."""

import gzip
import hashlib
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, substring_index

from tagtide.llm import queries, warc
from tagtide.llm.warc_format import Record
from tests.comparing import sorted_rows
from tests.llm.corpus import prose, make_df
from tests.rows import read_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
FETCHED_AT = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)

PAGES = [
    (-3, "https://a.example/é", "é" * 50),
    (1, None, None),
    (2, "", ""),
    (3, "https://a.example/3", "x" * 99),
    (4, "https://a.example/4", "x" * 99),
    (5, "https://a.example/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (6, "https://a.example/6", prose(1, 200_000)),
    *[
        (page_id, f"https://hot.example/{page_id}", "é" * 50)
        for page_id in range(7, 40)
    ],
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warc"))
    rows = [
        (*page, "own")
        for page in [*PAGES, PAGES[0], (None, "https://a.example/", "no id")]
    ]
    warc.write_archives(
        make_df(spark, f"{PAGE_SCHEMA}, payload string", rows),
        output_dir,
        file_bytes=2_000,
        fetched_at=FETCHED_AT,
    )
    return output_dir


def reference_records(pages) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, url, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                url,
            )
        )
    return records


def test_all_pages_round_trip(spark, typical_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(typical_dir, "pages")
    ]
    assert sorted_rows(queries.archived_pages(spark, typical_dir)) == reference_records(
        pages
    )


@pytest.mark.parametrize("max_read", [1, 2**23])
def test_edge_case_pages_round_trip_as_response_and_revisit_records(
    spark, archived, max_read
):
    records_df = warc.read_records(warc.read_index(spark, archived), max_read=max_read)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    assert sorted_rows(records_df.select(*columns)) == reference_records(PAGES)


def test_read_pages_resolves_revisits_to_unselected_records(spark, archived):
    index_df = warc.read_index(spark, archived)
    assert sorted_rows(
        warc.read_pages(index_df, index_df.filter(col("page_id") > 0))
    ) == [(page_id, url, html or "") for page_id, url, html in PAGES[1:]]


def test_rebuilt_index_matches_stored_index(spark, archived):
    def collect_with_basenames(index_df):
        return sorted_rows(
            index_df.withColumn("file", substring_index("file", "/", -1))
        )

    assert collect_with_basenames(
        warc.index_archives(spark, archived)
    ) == collect_with_basenames(warc.read_index(spark, archived))


def test_record_follows_warc_format_and_escapes_url_header_injection(spark, tmp_path):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(1, "http://a.example/ x\r\nWARC-Type: revisit", "hé")]
    )
    [(file,)] = sorted_rows(
        warc.write_archives(pages_df, str(tmp_path), fetched_at=FETCHED_AT).select(
            "file"
        )
    )
    warc_header, block = gzip.decompress(Path(file).read_bytes()).split(b"\r\n\r\n", 1)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3"
    )
    assert block.decode() == f"{http_header}\r\n\r\nhé\r\n\r\n"
    assert warc_header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 2025-03-04T05:06:07Z\r\n" in warc_header
    assert (
        b"\r\nWARC-Target-URI: http://a.example/%20x%0D%0AWARC-Type:%20revisit"
        in warc_header
    )
    assert warc_header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_only_the_selected_records_are_decoded(spark, tmp_path):
    index_df = warc.write_archives(
        make_df(spark, PAGE_SCHEMA, PAGES[:4]).coalesce(1), str(tmp_path)
    )
    [(file, offset)] = sorted_rows(
        index_df.filter(col("page_id") == 1).select("file", "offset")
    )
    with open(file, "r+b") as archive:
        archive.seek(offset + 20)
        archive.write(b"damage")
    assert sorted_rows(
        warc.read_records(index_df.filter(col("page_id") != 1)).select("page_id")
    ) == [(-3,), (2,), (3,)]
    with pytest.raises(Exception, match="decompressing"):
        sorted_rows(warc.read_records(index_df))


def test_uncommitted_task_output_is_ignored(spark, tmp_path):
    uncommitted_record = Record(
        1, None, "response", hashlib.sha256().hexdigest(), 0, payload=b""
    )
    assert list(
        warc._write_file(
            iter([uncommitted_record]), str(tmp_path), "2025-03-04T05:06:07Z", 1
        )
    )
    warc.write_archives(make_df(spark, PAGE_SCHEMA, [(1, None, None)]), str(tmp_path))
    assert (
        warc.index_archives(spark, str(tmp_path)).count()
        == len(list(tmp_path.rglob("*.warc.gz")))
        == 1
    )


@pytest.mark.parametrize(
    "spelled", [os.path.relpath, "file:{}".format], ids=["relative", "with a scheme"]
)
def test_output_path_resolves_consistently_with_spark(spark, tmp_path, spelled):
    output_dir = spelled(tmp_path / "crawl of March")
    written_index_df = warc.write_archives(
        make_df(spark, PAGE_SCHEMA, PAGES[:4]), output_dir
    )
    assert list((tmp_path / "crawl of March" / "archives").glob("*.warc.gz"))
    for index_df in (written_index_df, warc.index_archives(spark, output_dir)):
        assert sorted_rows(warc.read_records(index_df).select("page_id")) == [
            (-3,),
            (1,),
            (2,),
            (3,),
        ]


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 30), (70, 99), (169, 1)]
    reads = warc.coalesce_reads(
        [{"offset": offset, "length": length} for offset, length in ranges],
        max_gap=5,
        max_read=40,
    )
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [36, 40],
        [70],
        [169],
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        sorted_rows(
            warc.read_records(
                warc.write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
            )
        )
        == []
    )
