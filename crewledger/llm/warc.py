"""Read and write web pages as dictionary-compressed WARC archives with payload deduplication."""

from __future__ import annotations

import io
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha1,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)
from zstandard import train_dictionary

from crewledger.llm.tasks import (
    map_batches,
    open_file,
    resolve_output_folder,
    publish_file,
    spread,
)
from crewledger.llm.text_arrays import ROW_BYTES, SLICE_BYTES
from crewledger.llm.warc_format import (
    ArchiveWriter,
    WarcRecord,
    format_digest,
    read_header_fields,
    read_records,
    verify_digest,
)
from crewledger.operators.joins import lookup_join
from crewledger.operators.latest import deduplicate_by_key
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import stage, temporary_scratch

ARCHIVE_SUFFIX = ".warc.zst"

# The WARC standard's profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Zstandard cannot train a dictionary on fewer samples, so smaller sample sets are repeated.
_MIN_DICTIONARY_SAMPLES = 16
_SAMPLE_BYTES = 16_384
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


class _Page(NamedTuple):
    page_id: int | None
    url: bytes | None
    payload: bytes
    size: int
    digest: bytes
    is_revisited: bool | None = None
    is_revisit: bool | None = None
    original: int | None = None


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
    dictionary_bytes: int = 112_640,
    dictionary_records: int = 1_000,
    archive_bytes: int = 1 << 30,
) -> str:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder and return its path.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the
    response record and the rest become revisit records. Null ids rank lowest, and ties yield exactly one response.
    Null html becomes an empty payload, and payloads are never truncated. A missing url becomes ``about:blank``, and
    characters not allowed in a header are percent-encoded. Records are timestamped with ``captured_at``, which
    defaults to now. Empty input produces no archives. Other columns are ignored.

    The compression dictionary is trained on a hash-based sample of at most ``dictionary_records`` records, using the
    first 16 KiB of each. More archives are written if the session's shuffle partition count would make them exceed
    ``archive_bytes`` before compression. An ``index`` Parquet table in the same folder lists each page's archive,
    offset and length.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, folder)
    builder = _RecordBuilder(
        folder,
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )
    pages_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string").cast("binary"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumns({"size": length("payload"), "digest": unhex(sha1("payload"))})

    with temporary_scratch(spark):
        # Staging makes the generated row id (``place``) stable, so it can distinguish even identical rows.
        metadata_df = stage(
            pages_df.drop("payload").withColumn("place", monotonically_increasing_id())
        )
        payload_stats_df = stage(_summarize_payloads(metadata_df, min_revisit_bytes))
        stored_bytes = expr(
            f"coalesce(sum(size * if(repeated, 1, pages) + pages * {ROW_BYTES}), 0)"
        )
        n_distinct, n_duplicated, total_bytes = payload_stats_df.select(
            count("*"), count_if("repeated"), stored_bytes
        ).first()
        samples = map(
            bytes,
            builder.page_records(
                _sample_pages(pages_df, n_distinct, dictionary_records), "sample"
            ),
        )
        dictionary = _train_zstd_dictionary(list(samples), dictionary_bytes, level)

        records_df = _build_record_rows(
            pages_df, metadata_df, payload_stats_df.filter("repeated"), n_duplicated
        )
        partitioned_df = spread(
            records_df, total_bytes // archive_bytes, "page_id", "digest", "place"
        ).select(*_Page._fields)
        sorted_df = partitioned_df.sortWithinPartitions(
            "page_id", "digest", "url", "is_revisit"
        )
        _write_archive_partitions(sorted_df, builder, dictionary, level).write.parquet(
            f"{folder}/index"
        )
    return folder


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response or revisit record in the folder's archives, verifying digests.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), ``payload_bytes``
    and base32 ``payload_digest`` (both describing the full payload), and ``payload`` (null for revisits).
    """
    location = Folder(spark, str(folder))
    folder, file_names = location.absolute(), [
        name for name in location.data_names() if name.endswith(ARCHIVE_SUFFIX)
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with open_file(folder, file_name) as stream:
                for record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(record))
                        buffered_bytes += len(record.block) + ROW_BYTES
                    if buffered_bytes >= SLICE_BYTES:
                        yield zip(*rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)

    archives_df = spark.createDataFrame(
        pa.table({"archive": pa.array(file_names, pa.string())})
    )
    return map_batches(
        archives_df.repartition(max(1, len(file_names))), read_partition, _RECORD_SCHEMA
    )


@dataclass(frozen=True)
class _RecordBuilder:
    """Builds the WARC records for one run. Record ids derive from their location, so task retries reproduce them."""

    folder: str
    date: str

    def opening_record(self, archive_name: str) -> WarcRecord:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(archive_name),
            "WARC-Date": self.date,
            "WARC-Filename": archive_name,
            "Content-Type": "application/warc-fields",
        }
        return WarcRecord(
            fields, b"software: crewledger\r\nformat: WARC File Format 1.1\r\n"
        )

    def page_records(
        self, pages: Iterable[_Page], archive_name: str
    ) -> Iterator[WarcRecord]:
        """Yield one record per page. A revisited response's id derives from its digest, so any task can refer to it."""
        for index, page in enumerate(pages):
            record_id = self._record_id(
                page.digest.hex() if page.is_revisited else f"{archive_name}#{index}"
            )
            yield self._page_record(
                page,
                record_id,
                self._record_id(page.digest.hex()) if page.is_revisit else None,
            )

    def _page_record(
        self, page: _Page, record_id: str, refers_to: str | None
    ) -> WarcRecord:
        fields = {
            "WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(
                page.url or b"about:blank", safe=string.punctuation
            ),
            "WARC-Payload-Digest": format_digest(page.digest),
            "Page-ID": page.page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}\r\n\r\n"
        if not refers_to:
            return WarcRecord(fields, http_headers.encode() + page.payload)
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": page.original,
            "WARC-Truncated": "length",
        }
        return WarcRecord(fields | revisit_fields, http_headers.encode())

    def _record_id(self, name: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self.folder}/{name}').urn}>"


def _summarize_payloads(metadata_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Aggregate page metadata by payload.

    Returns the page count (``pages``), whether to deduplicate the payload (``repeated``), the canonical row that
    stores it (``chosen``), and whether that row has exact duplicates (``has_copies``).
    """
    page_key = "page_id, xxhash64(url) AS url_hash"
    return metadata_df.groupBy("digest", "size").agg(
        count("*").alias("pages"),
        expr(f"count(*) > 1 AND size >= {int(min_revisit_bytes)} AS repeated"),
        expr(f"max(struct({page_key}, place)) AS chosen"),
        expr(
            f"max(struct({page_key}, place)).place != max_by(place, struct({page_key}, -place)) AS has_copies"
        ),
    )


def _build_record_rows(
    pages_df: DataFrame,
    metadata_df: DataFrame,
    duplicated_df: DataFrame,
    n_duplicated: int,
) -> DataFrame:
    """Return one row per WARC record.

    Revisits are built from ``metadata_df``, so a duplicated payload is shuffled only for its response record.
    """
    canonical_df = duplicated_df.select("digest", "chosen", "has_copies")
    revisits_df = (
        lookup_join(metadata_df, canonical_df, ["digest"], at_most=n_duplicated)
        .filter("place != chosen.place")
        .withColumns(
            {
                "payload": lit(b""),
                "is_revisit": lit(True),
                "original": col("chosen.page_id"),
            }
        )
    )
    is_canonical = "page_id <=> chosen.page_id AND xxhash64(url) = chosen.url_hash"
    untied_df = lookup_join(
        pages_df, canonical_df, ["digest"], "left", n_duplicated, metadata_df
    )
    untied_df = untied_df.filter(f"chosen IS NULL OR NOT has_copies AND {is_canonical}")
    tied_df = lookup_join(
        pages_df, canonical_df.filter("has_copies"), ["digest"], skewed_like=metadata_df
    ).filter(is_canonical)
    responses_df = untied_df.union(
        deduplicate_by_key(tied_df, ["digest"], [col("size")])
    ).withColumns({"is_revisited": isnotnull("chosen"), "place": spark_partition_id()})
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _write_archive_partitions(
    sorted_df: DataFrame, builder: _RecordBuilder, dictionary: bytes, level: int
) -> DataFrame:
    """Write each partition as an archive and return the index rows."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        if (first_batch := next(batches, None)) is None:
            return
        rows = (
            row
            for batch in chain([first_batch], batches)
            for row in zip(*batch.to_pydict().values())
        )
        file_name = f"part-{TaskContext.get().partitionId():07d}{ARCHIVE_SUFFIX}"
        index_rows = []
        with publish_file(builder.folder, file_name) as stream:
            writer = ArchiveWriter(stream, dictionary, level)
            writer.write(builder.opening_record(file_name))
            for record in builder.page_records(map(_Page._make, rows), file_name):
                index_rows.append(
                    (record.fields["Page-ID"], file_name, *writer.write(record))
                )
                if len(index_rows) * ROW_BYTES >= SLICE_BYTES:
                    yield zip(*index_rows)
                    index_rows = []
        if index_rows:
            yield zip(*index_rows)

    return map_batches(
        sorted_df,
        write_partition,
        "page_id bigint, archive string, offset bigint, length bigint",
    )


def _sample_pages(
    pages_df: DataFrame, distinct_payloads: int, sample_size: int
) -> list[_Page]:
    """Sample pages with distinct payloads by hash. The scan filter oversamples by about 2x."""
    sampled_df = pages_df.filter(
        pmod(xxhash64("payload"), lit(max(distinct_payloads, 1))) < 2 * sample_size
    )
    truncated_cols = [substring(name, 1, _SAMPLE_BYTES) for name in ("url", "payload")]
    distinct_df = sampled_df.groupBy("digest").agg(
        F.max(struct("page_id", *truncated_cols, "size", "digest")).alias("page")
    )
    return [
        _Page(*row.page)
        for row in distinct_df.orderBy("digest").limit(sample_size).collect()
    ]


def _train_zstd_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    if not samples or not size:
        return b""
    # A dictionary only saves space if it is much smaller than the data it compresses.
    size = min(size, max(1024, sum(map(len, samples)) // 20))
    samples = samples * -(-_MIN_DICTIONARY_SAMPLES // len(samples))
    return train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    ).as_bytes()


def _record_to_row(record: WarcRecord) -> tuple:
    fields = record.fields
    response = io.BytesIO(record.block)
    response.readline()
    size = read_header_fields(response).get("content-length")
    digest = fields.get("warc-payload-digest")
    payload = response.read() if fields["warc-type"] == "response" else None
    if payload is not None:
        verify_digest(payload, digest)
        size = len(payload)
    numeric_values = fields.get("page-id"), fields.get("refers-to-page-id"), size
    page_id, refers_to, size = (
        None if value is None else int(value) for value in numeric_values
    )
    digest = digest and digest.partition(":")[2]
    return (
        page_id,
        fields.get("warc-target-uri"),
        fields["warc-type"],
        refers_to,
        size,
        digest,
        payload,
    )
