from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest

from stayline.llm import queries, queries_sql, warc
from stayline.llm.warc_format import payload_digest
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_table, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
# Synthetic records that mimic the output of another WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 9\r\n\r\ntool: any\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nWARC-Target-URI: ftp://a.test/\r\n"
    b"Content-Length: 16\r\n\r\n\xff\x00\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def round_trip(pages, base_dir, **options):
    raw_dir = str(base_dir / "whole 100%")
    seekable_dir = str(base_dir / "seekable é")
    warc.write_archives(pages, raw_dir, NOON, **options)
    warc.normalize_archives(pages.sparkSession, raw_dir, seekable_dir)
    return warc.read_archives(pages.sparkSession, seekable_dir)


def write_and_normalize_archive(spark, base_dir, content):
    (base_dir / "in").mkdir()
    (base_dir / "in" / "crawl.warc.gz").write_bytes(content)
    return warc.normalize_archives(spark, str(base_dir / "in"), str(base_dir / "out"))


def test_round_trip_preserves_edge_case_pages(table, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 500)
    warc_like = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    html_by_id = {
        1: None,
        2: "",
        -3: warc_like,
        4: warc_like,
        5: warc_like,
        6: "<p>long</p>" * 900_000,
        None: warc_like,
    }
    rows = [
        (page_id, "http://a.test/é\r\nPage-ID: 9", html)
        for page_id, html in html_by_id.items()
    ]
    pages = with_conflicting_columns(
        table(PAGES_SCHEMA, *rows, rows[3], (7, None, "x"))
    )
    records = round_trip(pages.repartition(3), tmp_path)
    actual = {row.page_id: row for row in warc.resolve_revisits(records).collect()}
    assert (
        records.count()
        == len(actual)
        == len({row.record_id for row in actual.values()})
        == 8
    )
    revisits = {
        page_id: row.refers_to
        for page_id, row in actual.items()
        if row.record_type == "revisit"
    }
    assert (
        revisits == {1: 2, -3: 5, 4: 5}
        and records.where("payload IS NULL").count() == 3
    )
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        assert actual[page_id][-3:] == (len(payload), payload_digest(payload), payload)
    assert (actual[7].url, actual[1].url) == (
        "about:blank",
        "http://a.test/%C3%A9%0D%0APage-ID:%209",
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(table, tmp_path):
    pages = table(
        PAGES_SCHEMA, (1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")
    )
    records = round_trip(pages, tmp_path, min_revisit_bytes=3).collect()
    assert {row.page_id: row.refers_to for row in records} == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


@pytest.mark.parametrize("cut", [None, 70])
def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path, cut):
    stream = b"".join(THIRD_PARTY_RECORDS)
    parts = [stream] if cut is None else [stream[:cut], stream[cut:]]
    manifest = write_and_normalize_archive(
        spark, tmp_path, b"".join(map(gzip.compress, parts))
    )
    archive = (tmp_path / "out" / "crawl.warc.gz").read_bytes()
    lines = (tmp_path / "out" / "crawl.warc.gz.index.jsonl").read_text().splitlines()
    members = [
        archive[entry["offset"] :][: entry["length"]]
        for entry in map(json.loads, lines)
    ]
    assert (
        list(map(gzip.decompress, members)) == THIRD_PARTY_RECORDS
        and b"".join(members) == archive
    )
    assert list(map(tuple, manifest.collect())) == [("crawl.warc.gz", 3, len(archive))]
    filtered_index = warc.read_index(spark, str(tmp_path / "out")).where(
        "url = 'ftp://a.test/'"
    )
    (record,) = warc.read_archives(
        spark, str(tmp_path / "out"), filtered_index
    ).collect()
    assert (record.record_type, record.payload) == (
        "resource",
        b"\xff\x00\r\n\r\nWARC/1.0\r\n",
    )


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))[:-20],
        gzip.compress(THIRD_PARTY_RECORDS[0][:-8]),
        gzip.compress(THIRD_PARTY_RECORDS[0][:30]),
        gzip.compress(b"<html>"),
        THIRD_PARTY_RECORDS[0],
    ],
    ids=["short stream", "short block", "short head", "no archive", "not compressed"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    with pytest.raises(Exception, match="crawl.warc.gz is damaged"):
        write_and_normalize_archive(spark, tmp_path, content)
    assert not list((tmp_path / "out").iterdir())


def test_write_archives_accepts_empty_input_and_refuses_to_overwrite(table, tmp_path):
    assert round_trip(table(PAGES_SCHEMA), tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(table(PAGES_SCHEMA, (1, "u", "x")), str(tmp_path), NOON)


def test_sample_pages_match_sql(spark, larger_folder):
    expected = run_sql(larger_folder, queries_sql.ARCHIVED_PAGES)
    assert_same_table(queries.archive_round_trip(spark, larger_folder), expected)
