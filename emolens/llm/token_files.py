"""Token files from which single documents can be read.

A file holds one zstandard frame per document, its ids as little-endian unsigned 32-bit integers.
Two skippable frames follow, so that any zstandard tool can still decompress the whole file:

- the document ids, as 64-bit integers;
- the seek table of the public zstandard seekable format: for each frame its compressed size, its
  decompressed size and the low 32 bits of the XXH64 checksum of its content.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.llm.token_ids import encoded
from emolens.llm.workspace import documents, stored
from emolens.session import new_run_dir

_IDS_MAGIC, _SEEK_MAGIC, _END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _filesystem(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


class TokenFile:
    """Reads the documents of one token file, each on its own."""

    def __init__(self, uri: str):
        filesystem, path = _filesystem(uri)
        self.file = filesystem.open_input_file(path)
        size = self.file.size()
        count, flags, magic = np.frombuffer(self.file.read_at(9, size - 9), [("n", "<u4"), ("flags", "u1"), ("magic", "<u4")])[0]
        if magic != _END_MAGIC or flags != _CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        count = int(count)
        table = size - 9 - _FRAME.itemsize * count
        self.frames = np.frombuffer(self.file.read_at(_FRAME.itemsize * count, table), _FRAME)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * count, table - 8 - 8 * count), "<i8")
        self.ends = np.cumsum(self.frames["packed"], dtype=np.int64)
        self.zstd = zstandard.ZstdDecompressor()

    def ids(self, number: int) -> bytes:
        """The ids of the document with this number in the file; reads only its frame."""
        frame = self.frames[number]
        packed = self.file.read_at(int(frame["packed"]), int(self.ends[number] - frame["packed"]))
        ids = self.zstd.decompress(packed, max_output_size=int(frame["size"]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != frame["checksum"]:
            raise ValueError(f"document {self.doc_ids[number]} does not match its checksum")
        return ids

    def find(self, doc_id: int) -> bytes | None:
        """The ids of a document by its id, or nothing if the file does not have it."""
        number = int(np.searchsorted(self.doc_ids, doc_id))
        return self.ids(number) if number < len(self.doc_ids) and self.doc_ids[number] == doc_id else None


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


def _written(folder: str, tokenizer: str, end_id: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        # A task that is tried again writes another file; only files of finished tasks are listed.
        uri = f"{folder}/{uuid.uuid4().hex}.ids.zst"
        filesystem, path = _filesystem(uri)
        filesystem.create_dir(os.path.dirname(path), recursive=True)
        zstd, doc_ids, frames, total = zstandard.ZstdCompressor(level=3), [], [], 0
        with filesystem.open_output_stream(path, compression=None) as out:
            while batch is not None:
                doc_ids.append(batch.column("doc_id").to_numpy())
                for ids in encoded(batch.column("text"), tokenizer, end_id):
                    packed = zstd.compress(ids)
                    out.write(packed)
                    frames.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                    total += len(ids) // 4
                batch = next(batches, None)
            doc_ids = np.concatenate(doc_ids).astype("<i8")
            out.write(_skippable(_IDS_MAGIC, doc_ids.tobytes()))
            end = np.array([(len(frames), _CHECKSUMS, _END_MAGIC)], [("n", "<u4"), ("flags", "u1"), ("magic", "<u4")])
            out.write(_skippable(_SEEK_MAGIC, np.array(frames, _FRAME).tobytes() + end.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([uri]), pa.array([int(doc_ids[0])]), pa.array([len(frames)]), pa.array([total])],
            ["file", "first_doc_id", "n_docs", "n_tokens"],
        )

    return rows


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode documents and write them to files in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored, and so are rows with a
    null ``doc_id``.  A null text is the end token alone.  Every row of a repeated ``doc_id`` is written.
    ``folder`` must be one that all executors reach; ``tokenizer`` is a file on each of them.

    Returns one row per file: ``file, first_doc_id, n_docs, n_tokens, start``, where ``start`` counts the
    ids in all files before it.
    """
    files = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_written(folder, tokenizer, end_id), "file string, first_doc_id long, n_docs long, n_tokens long"),
        "token-files",
    )
    order = Window.orderBy("first_doc_id")
    return files.withColumn("start", F.sum("n_tokens").over(order) - F.col("n_tokens"))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
            file = TokenFile(uri)
            starts = start + np.cumsum(file.frames["size"] // 4, dtype=np.int64) - file.frames["size"] // 4
            for a in range(0, len(starts), 500):
                b = min(a + 500, len(starts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids[a:b]),
                        pa.array(starts[a:b]),
                        pa.array([file.ids(k) for k in range(a, b)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the files that :func:`write_token_files` lists: ``doc_id, start, ids``."""
    count = max(1, files.count())
    return files.select("file", "start").repartition(count).mapInArrow(_read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report what the files hold; id 1 ends each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(documents(spark, data_dir), new_run_dir(spark, "token-ids"), tokenizer, end_id=1)
    return read_token_files(files).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
