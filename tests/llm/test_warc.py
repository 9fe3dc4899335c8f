"""Lossless round-trip tests for WARC archives. The pages, URLs and corruption are synthetic."""

from __future__ import annotations

import io
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.sql.functions import lit
from zstandard import (
    ZstdCompressionDict,
    ZstdDecompressor,
    ZstdError,
    compress,
    get_frame_parameters,
)

from crewledger.llm.tasks import publish_file
from crewledger.llm.warc import read_archives, write_archives
from crewledger.llm.warc_format import CorruptArchiveError, read_records
from crewledger.session import temporary_settings
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, create_df

HTML_TEMPLATE = '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"></head><body><p>{}</p></body></html>'
PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{page_id}",
            HTML_TEMPLATE.format(generate_text(page_id, 60)),
        )
        for page_id in range(100, 300)
    ),
    *(
        (page_id, f"http://example.org/{page_id}", "<p>Not found</p>")
        for page_id in range(300, 400)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\0😀\r\n\r\n"),
    (4, "http://example.org/long", generate_text(1, 200_000)),
    *[(5, "http://example.org/twice", "twice")] * 2,
    (5, "http://example.org/other", "other"),
    (None, "http://example.org/lost", "other"),
    *[(None, "http://example.org/lost", "unnamed")] * 2,
]


def pages(spark, rows):
    df = create_df(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: lit(1) for name in ("payload", "digest", "size", "repeated", "original")}
    )


def reference_warc_records(rows, min_revisit_bytes=0) -> list[tuple]:
    response_id_by_payload, records = {}, []
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        payload = (html or "").encode()
        size_and_digest = len(payload), b32encode(sha1(payload).digest()).decode()
        if payload in response_id_by_payload and len(payload) >= min_revisit_bytes:
            records.append(
                (
                    page_id,
                    "revisit",
                    response_id_by_payload[payload],
                    *size_and_digest,
                    None,
                )
            )
        else:
            records.append((page_id, "response", None, *size_and_digest, payload))
            response_id_by_payload[payload] = page_id
    return records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_archives(pages(spark, PAGES), path)
    return path


def test_pages_round_trip_with_deduplicated_payloads(spark, folder):
    records = read_archives(spark, folder)
    assert_same_rows(records.drop("url"), reference_warc_records(PAGES))
    urls = dict(records.select("page_id", "url").collect())
    assert (
        urls[1] == urls[2] == "about:blank"
        and urls[3] == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    )


@pytest.mark.usefixtures("as_if_huge")
def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    records = read_archives(
        spark,
        write_archives(pages(spark, PAGES), min_revisit_bytes=6, dictionary_bytes=0),
    )
    assert_same_rows(records.drop("url"), reference_warc_records(PAGES, 6))


@pytest.mark.parametrize("min_revisit_bytes", [0, 100])
def test_duplicate_rows_do_not_skew_archives(spark, tmp_path, min_revisit_bytes):
    row = (7, "http://example.org/hot", "<p>Not found</p>")
    duplicates_df = (
        spark.range(0, 900, 1, 30).select(*map(lit, row)).toDF("page_id", "url", "html")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_archives(duplicates_df, tmp_path, min_revisit_bytes)
    assert_same_rows(
        read_archives(spark, tmp_path).drop("url"),
        reference_warc_records([row] * 900, min_revisit_bytes),
    )
    records_per_archive = Counter(
        entry.archive for entry in spark.read.parquet(str(tmp_path / "index")).collect()
    )
    assert max(records_per_archive.values()) < 900 / 3


def test_archive_count_scales_with_input_size(spark, tmp_path):
    rows = PAGES[:200]
    write_archives(
        pages(spark, rows),
        tmp_path,
        archive_bytes=sum(len(html) for *_, html in rows) // 20,
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) >= 20
    assert_same_rows(
        read_archives(spark, tmp_path).drop("url"), reference_warc_records(rows)
    )


def test_rows_tied_for_response_record_preserve_their_urls(spark):
    rows = [(1, f"http://example.org/{name}", "same") for name in "aabbc"]
    records = read_archives(spark, write_archives(pages(spark, rows))).collect()
    assert sorted(record.url for record in records) == [url for _, url, _ in rows]
    assert Counter(record.record_type for record in records) == {
        "response": 1,
        "revisit": 4,
    }


def test_each_record_is_an_independent_zstd_frame_using_the_archive_dictionary(
    spark, folder
):
    bytes_with_dictionary = bytes_without_dictionary = 0
    for entry in (
        spark.read.parquet(str(folder / "index")).filter("page_id >= 100").collect()
    ):
        content = (folder / entry.archive).read_bytes()
        assert content[:4] == bytes.fromhex("5d2a4d18")
        dictionary = ZstdCompressionDict(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        compressed = content[entry.offset : entry.offset + entry.length]
        record = ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        assert get_frame_parameters(compressed).dict_id == dictionary.dict_id() != 0
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"\r\nPage-ID: {entry.page_id}\r\n".encode() in record
        )
        assert next(read_records(io.BytesIO(content), entry.offset)).fields[
            "page-id"
        ] == str(entry.page_id)
        bytes_with_dictionary = bytes_with_dictionary + entry.length
        bytes_without_dictionary = bytes_without_dictionary + len(compress(record))
    assert 0 < bytes_with_dictionary < 0.6 * bytes_without_dictionary


def test_record_ids_are_unique_and_revisits_reference_their_response(folder):
    archives = [io.BytesIO(path.read_bytes()) for path in folder.glob("*.warc.zst")]
    records = [
        record.fields for archive in archives for record in read_records(archive)
    ]
    records_by_id = {fields["warc-record-id"]: fields for fields in records}
    assert len(archives) > 1 and len(records_by_id) == len(records) == len(PAGES) + len(
        archives
    )
    for revisit in (fields for fields in records if fields["warc-type"] == "revisit"):
        original = records_by_id[revisit["warc-refers-to"]]
        assert (
            original["warc-type"] == "response"
            and original["warc-payload-digest"] == revisit["warc-payload-digest"]
        )


def test_detects_corrupt_archives(folder):
    content = min(folder.glob("*.warc.zst")).read_bytes()
    for corrupted in (
        content[:-2],
        content[:-20] + bytes([content[-20] ^ 1]) + content[-19:],
    ):
        with pytest.raises((CorruptArchiveError, ZstdError)):
            list(read_records(io.BytesIO(corrupted)))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_tables_too_small_for_dictionary_training(spark, rows):
    assert_same_rows(
        read_archives(spark, write_archives(pages(spark, rows))).drop("url"),
        reference_warc_records(rows),
    )


def test_publish_file_is_atomic_and_overwrites_on_retry(tmp_path):
    with pytest.raises(KeyboardInterrupt), publish_file(
        f"file:{tmp_path}", "part"
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert not list(tmp_path.glob("[!.]*"))
    for content in (b"first attempt", b"second"):
        with publish_file(f"file:{tmp_path}", "part") as stream:
            stream.write(content)
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"second"]
