"""Token-id files with a shared compression dictionary and direct access to every document.

One file holds the documents of one range of ids, each compressed on its own
with a zstandard dictionary trained on token ids. Layout, little-endian:

====================  =====================================================
``TOKF``              magic, 4 bytes
dictionary hash       32 bytes, SHA-256 of the dictionary
documents             compressed ids (unsigned 32-bit), one frame each
index                 per document: doc_id (int64), frame offset, frame size,
                      number of ids (uint64 each)
tail                  offset of the index, number of documents (uint64 each)
====================  =====================================================

Documents with a null id are written with the smallest 64-bit number.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.arrow import slices
from shelfline.llm.tokens import encoder
from shelfline.sources.tables import fresh_folder, stored

MAGIC = b"TOKF"
NULL_ID = -(2**63)
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u8"), ("n_ids", "<u8")])
#: Texts encoded in one go: the more, the fewer words are looked up twice.
TEXTS_AT_A_TIME = 4096
FILES = "part int, path string, documents long, ids long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a shared folder given as a path or URI."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def train_dictionary(docs: DataFrame, tokenizer: str, rows: int = 2000, size: int = 64 << 10) -> bytes:
    """A compression dictionary of at most ``size`` bytes from the ids of about ``rows`` documents.

    The first 4,000 ids of a document are enough for it. With too little to
    learn from the dictionary is empty, and documents compress without one.
    """
    share = min(1.0, rows / max(1, docs.count()))
    texts = docs.where("text <> ''").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share * (1 << 20))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[:16_000] for x in encoder(tokenizer).encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])

    samples = [bytes(r.ids) for r in texts.select(F.substring("text", 1, 20_000).alias("text")).limit(2 * rows).mapInArrow(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


class TokenFile:
    """Reads single documents of one token file."""

    def __init__(self, source, dictionary: bytes):
        self.source = source
        source.seek(0)
        if source.read(36) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file of this dictionary")
        source.seek(-16, io.SEEK_END)
        at, count = np.frombuffer(source.read(16), "<u8").tolist()
        source.seek(at)
        self.index = np.frombuffer(source.read(count * INDEX.itemsize), INDEX)
        self.zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at a position of the index."""
        entry = self.index[position]
        self.source.seek(int(entry["offset"]))
        frame = self.source.read(int(entry["size"]))
        return np.frombuffer(self.zstd.decompress(frame, max_output_size=4 * int(entry["n_ids"])), "<u4")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, dictionary: bytes, folder: str) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; returns the list of files in that order.

    Each task writes one range of ids to a file with a name of its own, and
    only files that a finished task reports are listed, so a repeated task
    does no harm. ``first_id`` counts the ids in all earlier files.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, base = open_folder(folder)
        store.create_dir(base, recursive=True)
        path, out, index, at, part = f"{base}/{uuid.uuid4().hex}.tok", None, [], 36, None
        for batch in slices(batches, TEXTS_AT_A_TIME):
            if out is None:
                out, part = store.open_output_stream(path), batch.column("part")[0].as_py()
                out.write(MAGIC + hashlib.sha256(dictionary).digest())
            texts = encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                frame = zstd.compress(ids + end)
                out.write(frame)
                index.append((NULL_ID if doc_id is None else doc_id, at, len(frame), len(ids) // 4 + 1))
                at += len(frame)
        if out is not None:
            out.write(np.array(index, INDEX).tobytes() + np.array([at, len(index)], "<u8").tobytes())
            out.close()
            row = {"part": part, "path": path, "documents": len(index), "ids": sum(x[3] for x in index)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    ranges = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ranges.withColumn("part", F.spark_partition_id()).mapInArrow(write, FILES), "token-file-list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("first_id", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_tokens(files: DataFrame, dictionary: bytes, folder: str) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as source:
                    file = TokenFile(source, dictionary)
                    n = file.index["n_ids"].astype("i8")
                    sums = [crc32(file.ids(i)) for i in range(len(n))]
                    doc_ids = file.index["doc_id"]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(row["first_id"] + np.cumsum(n) - n), pa.array(n), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = files.select("path", "first_id").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the documents to token files below ``folder`` and read their digests back.

    Null and empty texts hold the end id alone. Documents that share an id
    stand side by side in any order. An empty table gives no file and no row.
    """
    folder = folder or fresh_folder(docs.sparkSession, "token-files")
    dictionary = train_dictionary(docs, tokenizer)
    return read_tokens(write_tokens(docs, tokenizer, end_id, dictionary, folder), dictionary, folder)
