"""Read and write a corpus as binary files of range-coded token ids, sorted by document id.

Each file has a header (magic bytes, version, vocabulary size) followed by blocks of whole documents. A block contains

- a header: document count, token count, encoded size in bytes, CRC-32 of the token ids and CRC-32 of the block body;
- a document table: each document's id, null-id flag and token count;
- the token ids encoded by ``range_coder``, whose model is reset for every block.

All numbers are little-endian. A ``manifest`` Parquet table in the same folder lists each file with the corpus offset
of its first token. The manifest is written last, and files it does not list are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from struct import Struct
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from crewledger.llm.corpus import select_id_and_text
from crewledger.llm.range_coder import MAX_VOCABULARY_SIZE, decode_ids, encode_ids
from crewledger.llm.tasks import (
    map_batches,
    open_file,
    resolve_output_folder,
    publish_file,
    split_text_batches,
)
from crewledger.llm.text_arrays import to_binary_array, lengths_to_offsets
from crewledger.llm.tokenizing import TOKENIZE_BATCH_BYTES, Vocabulary
from crewledger.sources.folders import Folder

_MARK, _VERSION = b"CLID", 1
_FILE_HEADER = Struct("<4sHI")
_BLOCK_HEADER = Struct("<IQQII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("length", "<u4")])
_MANIFEST_SCHEMA = "part int, file string, n_ids bigint"

# A document table and the concatenated token ids of its documents.
Block = tuple[np.ndarray, np.ndarray]


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str | None = None,
    block_ids: int = 3_000_000,
) -> str:
    """Write each text's token ids, followed by ``end_id``, to a new or empty folder and return its path.

    A block is flushed once it reaches ``block_ids`` tokens; a text is never split across blocks. Null or empty text
    produces only ``end_id``. Every row is a document: rows sharing an id are written consecutively in deterministic
    order, and null ids sort first. Empty input produces an empty manifest. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    vocabulary, folder = Vocabulary(spark, tokenizer_file), resolve_output_folder(
        spark, folder
    )
    vocabulary_size = max(vocabulary.size, end_id + 1)
    if vocabulary_size > MAX_VOCABULARY_SIZE:
        raise ValueError(f"ids must be below {MAX_VOCABULARY_SIZE}")
    header = _FILE_HEADER.pack(_MARK, _VERSION, vocabulary_size)

    def tokenize_batch(batch: pa.RecordBatch) -> Block:
        ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
        columns = [
            np.asarray(batch["doc_id"].fill_null(0)),
            np.asarray(batch["doc_id"].is_null()),
            np.diff(offsets),
        ]
        return np.rec.fromarrays(columns, _DOCUMENT_DTYPE), ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        if (first_batch := next(batches, None)) is None:
            return
        chunks = map(
            tokenize_batch,
            split_text_batches(
                chain([first_batch], batches), min(TOKENIZE_BATCH_BYTES, 2 * block_ids)
            ),
        )
        partition_id = TaskContext.get().partitionId()
        n_ids = 0
        file_name = f"part-{partition_id:07d}.ids"
        with publish_file(folder, file_name) as stream:
            stream.write(header)
            for documents, ids in _batch_into_blocks(chunks, block_ids):
                stream.write(_serialize_block(documents, ids, vocabulary_size))
                n_ids += len(ids)
        yield [partition_id], [file_name], [n_ids]

    # The last key salts even identical rows, so a skewed doc_id can always be spread across several files.
    salt_keys = {"digest": xxhash64("text"), "origin": spark_partition_id()}
    partitioned_df = (
        select_id_and_text(docs)
        .withColumns(salt_keys)
        .repartitionByRange("doc_id", *salt_keys)
    )
    files_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "digest").drop(*salt_keys),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    files_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, corpus offset ``start`` and token ``ids`` packed as little-endian uint32."""
    folder = Folder(spark, str(folder)).absolute()
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with open_file(folder, entry["file"]) as stream:
                for documents, ids in read_blocks(stream):
                    offsets = lengths_to_offsets(documents["length"].astype(np.int64))
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                    )
                    yield doc_ids, start + offsets[:-1], to_binary_array(
                        ids, 4 * offsets
                    )
                    start += len(ids)
            if start != entry["start"] + entry["n_ids"]:
                raise CorruptTokenFileError(
                    f"{entry['file']} does not hold the {entry['n_ids']} ids of the manifest"
                )

    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        read_partition,
        "doc_id bigint, start bigint, ids binary",
    )


def read_blocks(stream: BinaryIO) -> Iterator[Block]:
    """Decode and validate the blocks of one token file."""
    magic, version, vocabulary_size = _FILE_HEADER.unpack(
        _require_size(stream.read(_FILE_HEADER.size), _FILE_HEADER.size)
    )
    if (magic, version) != (_MARK, _VERSION):
        raise CorruptTokenFileError("not a token file of this version")
    while header := stream.read(_BLOCK_HEADER.size):
        n_documents, n_ids, encoded_size, ids_crc, body_crc = _BLOCK_HEADER.unpack(
            _require_size(header, _BLOCK_HEADER.size)
        )
        table_size = n_documents * _DOCUMENT_DTYPE.itemsize
        body = _require_size(
            stream.read(table_size + encoded_size), table_size + encoded_size
        )
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        if crc32(body) != body_crc or documents["length"].sum() != n_ids:
            raise CorruptTokenFileError("a block does not match its checksum")
        ids = decode_ids(body[table_size:], n_ids, vocabulary_size)
        if crc32(ids) != ids_crc:
            raise CorruptTokenFileError(
                "a block does not decode to the ids that were written"
            )
        yield documents, ids


def _serialize_block(
    documents: np.ndarray, ids: np.ndarray, vocabulary_size: int
) -> bytes:
    encoded = encode_ids(ids, vocabulary_size)
    body = documents.tobytes() + encoded
    return (
        _BLOCK_HEADER.pack(
            len(documents),
            len(ids),
            len(encoded),
            crc32(np.asarray(ids, "<u4")),
            crc32(body),
        )
        + body
    )


def _batch_into_blocks(chunks: Iterable[Block], block_ids: int) -> Iterator[Block]:
    buffer: list[Block] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(ids) for _, ids in buffer) >= block_ids:
            block, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield block
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _require_size(data: bytes, expected_size: int) -> bytes:
    if len(data) != expected_size:
        raise CorruptTokenFileError("the file is cut short")
    return data
