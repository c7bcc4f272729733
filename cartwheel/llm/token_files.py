"""Token-id files: ids packed at the vocabulary's bit width, readable at any position.

A file holds the documents of one range of ``doc_id``, in ascending order:

    blocks    ids in blocks of BLOCK_IDS, each id in ``width`` bits, low bits first
    index     doc_id of each document, end of each document in ids, byte offset
              of each block (three arrays of little-endian 64-bit integers)
    trailer   document, id and block counts, index position, width, magic number

``width`` is the smallest number of bits that holds every id of the vocabulary.
As every id is equally wide, numpy unpacks a block at once, and a reader fetches
only the blocks that hold the ids it wants.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.batches import text_slices
from cartwheel.sources.staging import staged, work_folder
from cartwheel.llm.tokens import default_tokenizer, encoder, shared_tokenizer

BLOCK_IDS = 1 << 16
NO_DOC_ID = -(1 << 63)

_TRAILER = struct.Struct("<QQQQI8s")
_MAGIC = b"TOKENIDS"


def bit_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Each id in ``width`` bits, low bits first, padded to a whole byte."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a block as little-endian unsigned 32-bit integers."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits.reshape(count, width)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Appends documents to a file; at most one block of ids is kept in memory."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.offsets = [0]
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self.doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(whole=True)

    def _write_blocks(self, whole: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.int32)
        end = len(ids) // BLOCK_IDS * BLOCK_IDS if whole else len(ids)
        for i in range(0, end, BLOCK_IDS):
            data = pack(ids[i:min(i + BLOCK_IDS, end)], self.width)
            self.stream.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting, self.n_waiting = [ids[end:]], len(ids) - end

    def finish(self) -> None:
        self._write_blocks(whole=False)
        for numbers in (self.doc_ids, self.ends, self.offsets):
            self.stream.write(np.array(numbers, "<i8").tobytes())
        self.stream.write(_TRAILER.pack(len(self.doc_ids), self.n_ids, len(self.offsets) - 1,
                                        self.offsets[-1], self.width, _MAGIC))


class TokenReader:
    """Random access to the ids of a finished file."""

    def __init__(self, file):
        self.file = file
        file.seek(file.size() - _TRAILER.size)
        n_docs, self.n_ids, n_blocks, index, self.width, magic = _TRAILER.unpack(
            file.read(_TRAILER.size))
        if magic != _MAGIC:
            raise ValueError("not a token-id file")
        file.seek(index)
        numbers = np.frombuffer(file.read(8 * (2 * n_docs + n_blocks + 1)), "<i8")
        self.doc_ids, self.ends, self.offsets = np.split(numbers, [n_docs, 2 * n_docs])
        self._kept: tuple[int, np.ndarray] | None = None

    def _block(self, k: int) -> np.ndarray:
        if self._kept is None or self._kept[0] != k:
            self.file.seek(int(self.offsets[k]))
            data = self.file.read(int(self.offsets[k + 1] - self.offsets[k]))
            self._kept = k, unpack(data, self.width, min(BLOCK_IDS, self.n_ids - k * BLOCK_IDS))
        return self._kept[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` of the file."""
        parts = [self._block(k)[max(0, start - k * BLOCK_IDS):stop - k * BLOCK_IDS]
                 for k in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS))]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """doc_id, start in the file and ids of every document."""
        start = 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist()):
            yield None if doc_id == NO_DOC_ID else doc_id, start, self.ids(start, end)
            start = end


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write the ids, closed by ``end_id``, as token-id files.

    Documents are sorted by ``doc_id`` over all files; rows that repeat a doc_id
    stay, in the order of their text, and rows without a doc_id come first.  A
    null text counts as empty, so it holds the end id alone.  An empty table
    writes no file.  Columns other than ``doc_id`` and ``text`` are not read.

    Returns the list of files: ``part`` (their order), ``file``, ``n_docs``,
    ``n_ids`` and ``first_id``, the number of ids in all files before.  A task that
    runs again writes a new file, and only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    definition = shared_tokenizer(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        width = bit_width(max(encode.vocabulary_size, end_id + 1))
        target, path = fs.FileSystem.from_uri(folder)
        writer, part = None, TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for rows in text_slices(batch):
                if writer is None:
                    target.create_dir(path, recursive=True)
                    stream = target.open_output_stream(f"{path}/{name}")
                    writer = TokenWriter(stream, width)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(),
                                       encode.encode(rows.column("text"))):
                    writer.add(doc_id, np.append(ids, np.int32(end_id)))
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [f"{folder}/{name}"],
                 "n_docs": [len(writer.doc_ids)], "n_ids": [writer.n_ids]})

    files = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(write, "part int, file string, n_docs long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files, in parallel over the files.

    ``start`` is the number of ids of all documents before, ``n_tokens`` the number
    of its ids and ``ids_crc32`` their checksum as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, path = fs.FileSystem.from_uri(row["file"])
                with source.open_input_file(path) as file:
                    found = [(doc_id, row["first_id"] + start, len(ids), zlib.crc32(ids.tobytes()))
                             for doc_id, start, ids in TokenReader(file).documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*found)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return (files.select("file", "first_id").repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token-id files of ``documents`` and check them by reading them back.

    Returns position, length and checksum of each document as found in the files.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, default_tokenizer(), work_folder(spark)))
