"""All pages are synthetic, and some archives are deliberately corrupted."""

import hashlib
import io
from random import Random

import pytest
import zstandard

from reelgauge.llm.seekable import BundleReader, BundleWriter
from reelgauge.llm.warc import Archive
from reelgauge.llm.warc_records import Page, format_record, parse_records
from tests.llm.support import generate_text
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, f"{tmp_path}/an archive")


def test_arbitrary_payloads_round_trip(archive, frame):
    htmls = [
        None,
        "",
        "é灯\x00",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "x" * 3_000_000,
    ]
    urls = [
        None,
        "",
        "http://a.example/ä b",
        "http://a.example/\r\nWARC-Type: revisit",
        "u",
    ]
    rows = [(n, url, html, "clash") for n, (url, html) in enumerate(zip(urls, htmls))]
    archive.write(frame(f"{PAGE_SCHEMA}, payload string", rows))
    records = sorted(archive.records().collect(), key=lambda record: record.page_id)
    assert [record.payload for record in records] == [
        (html or "").encode() for html in htmls
    ]
    assert all(r.payload_digest == hashlib.sha1(r.payload).hexdigest() for r in records)
    assert {record.record_type for record in records} == {"response"}
    assert [r.url for r in records[:3]] == ["about:blank"] * 2 + [
        "http://a.example/%C3%A4%20b"
    ]


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    archive, frame, at_scale
):
    large_html, small_html = "é" * 500, "s" * 999
    page_ids = [None, *range(40), 39, 3]
    pages = [(n, "u", large_html) for n in page_ids] + [
        (50, "u", small_html),
        (51, "u", small_html),
    ]
    archive.write(frame(PAGE_SCHEMA, pages))
    records_df = archive.records()
    assert_same_rows(
        records_df.select("page_id", "payload_bytes", "record_type", "refers_to"),
        [
            (n, 1000, "response", None) if n == 39 else (n, 1000, "revisit", 39)
            for n in page_ids
        ]
        + [(50, 999, "response", None), (51, 999, "response", None)],
    )
    originals_df = archive.fetch(records_df.selectExpr("refers_to_record AS record_id"))
    assert_same_rows(
        originals_df.select("page_id", "payload"), [(39, large_html.encode())] * 2
    )


def test_index_locates_records_in_single_frames_of_standard_zstd_files(
    archive, frame, tmp_path
):
    rng = Random(0)
    pages_df = frame(
        PAGE_SCHEMA, [(n, f"u{n}", generate_text(rng, 50)) for n in range(200)]
    ).coalesce(2)
    index = archive.write(pages_df, frame_bytes=3000, bundle_bytes=30_000).collect()
    assert (
        len({entry.bundle for entry in index}) > 2 and max(e.offset for e in index) > 0
    )
    for entry in index[::17]:
        content = (tmp_path / "an archive/bundles" / entry.bundle).read_bytes()
        frame_data = BundleReader(io.BytesIO(content)).frame(entry.frame)
        record = frame_data[entry.offset :][: entry.length]
        assert [parsed.record_id for parsed in parse_records(record)] == [
            entry.record_id
        ]
        reader = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        assert record in reader.read()


def test_ignores_orphan_files_from_failed_attempts_and_previous_writes(
    archive, frame, tmp_path
):
    archive.write(frame(PAGE_SCHEMA, [(1, "u", "old")]))
    (tmp_path / "an archive/bundles/half-written.warc.zst").write_bytes(b"\x28\xb5")
    archive.write(frame(PAGE_SCHEMA, [(2, "u", "new")]))
    assert_same_rows(archive.records().select("page_id"), [(2,)])
    archive.write(frame(PAGE_SCHEMA, []))
    assert archive.records().isEmpty()


def test_detects_corrupt_records_and_truncated_bundles():
    _, record = format_record(Page(1, "u"), b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        list(parse_records(record.replace(b"payload\r", b"pAyload\r")))
    sink = io.BytesIO()
    writer = BundleWriter(sink, frame_bytes=10)
    writer.add(record)
    writer.finish()
    for length in (3, -1):
        with pytest.raises(ValueError, match="seek table"):
            BundleReader(io.BytesIO(sink.getvalue()[:length]))
