"""Tests for WARC round trips and bundle compatibility with standard tools, on synthetic pages."""

import base64
import hashlib
import shutil

import pytest
import zstandard

from tests.llm.corpus import sorted_rows, random_text
from wickhouse.llm import queries, warc
from wickhouse.llm.warc_records import format_record, parse_record

PAGES = [
    (1, "http://example.com/a", "<p>é</p>"),
    (2, "http://example.com/b\r\nWARC-Type: x", "<p>é</p>"),
    (None, "http://example.com/c", "<p>é</p>"),
    (4, None, None),
    (3, "", ""),
    *[(5, "http://example.com/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n")] * 2,
    (6, "http://example.com/long", random_text(6, 40_000)),
    *[(n, f"http://example.com/{n}", random_text(n % 400, 30)) for n in range(10, 700)],
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.selectExpr(
        "*", "'mine' AS payload", "'mine' AS content", "'mine' AS record_id"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    size_options = {"min_revisit_bytes": 1, "frame_bytes": 4000, "bundle_bytes": 50_000}
    warc.write_archive(make_pages_df(spark, PAGES), str(archive_dir), **size_options)
    return archive_dir


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_round_trip_returns_expected_record_metadata(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(rows, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_original = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_original))
    assert sorted_rows(
        queries.warc_round_trip(spark, str(tmp_path)).collect()
    ) == sorted_rows(expected)


def test_reads_selected_records_intact(spark, archive):
    filtered_index_df = warc.read_index(spark, str(archive)).filter("page_id <= 6")
    records = {
        row.page_id: row
        for row in warc.read_records(filtered_index_df, str(archive)).collect()
    }
    assert records[6].payload.decode() == random_text(6, 40_000)
    assert records[2].original_id == records[1].record_id and records[2].payload is None
    assert records[2].url == "http://example.com/b%0D%0AWARC-Type:%20x"
    assert [(records[n].url, records[n].payload) for n in (3, 4)] == [(None, b"")] * 2


def test_bundles_are_valid_zstandard_files(spark, archive):
    index = warc.read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    bundles = list(archive.glob("bundles/*.warc.zst"))
    assert len(bundles) > 2 and max(entry.frame for entry in index) > 5
    for bundle in bundles:
        assert bundle.read_bytes()[-4:] == bytes.fromhex("b1ea928f")
        with zstandard.open(bundle) as stream:
            for entry in (entry for entry in index if entry.bundle == bundle.name):
                assert (
                    parse_record(stream.read(entry["length"]))["record_id"]
                    == entry.record_id
                )
            assert stream.read() == b""


def test_ignores_orphaned_bundle_from_failed_task(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "archive")
    shutil.copy(
        next(archive_copy.glob("bundles/*.warc.zst")),
        archive_copy / "bundles" / "stray.warc.zst",
    )
    assert warc.read_records(
        warc.read_index(spark, str(archive_copy)), str(archive_copy)
    ).count() == len(PAGES)


def test_parse_record_rejects_corrupted_records():
    # The record is corrupted on purpose.
    record = format_record(
        "urn:uuid:1", 1, None, b"payload", None, "2024-01-01T00:00:00Z"
    )
    for corrupted in (record[:-1], record.replace(b"payload", b"paylode")):
        with pytest.raises(ValueError):
            parse_record(corrupted)
