"""Token-id files: every id in the fewest bits that hold the vocabulary.

A file is a row of blocks of ``BLOCK_IDS`` ids (the last may be shorter),
packed big-endian at a fixed width, then an index: document ids, where each
document's ids end, and the byte offset of every block.  The last 33 bytes are
five little-endian numbers (bits per id, ids, documents, blocks, byte offset
of the index), a four-letter mark and a line feed.  Blocks are also followed
by a line feed, since Spark's text writer, which publishes only the files of
successful tasks on any storage, puts one after each record.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import new_folder, read_table, stored
from lendscope.llm.tokens import encoder, slices

BLOCK_IDS = 1 << 16
#: Text of a file in bytes, so that a reader can hold one.
FILE_TEXT_BYTES = 256 << 20
_MARK = b"TIDS"
_TAIL = "<IQQQ4s"
_TAIL_SIZE = struct.calcsize(_TAIL)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive big-endian numbers of ``bits`` bits."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(each[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype(np.uint32)
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=bits * count).reshape(-1, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = each
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, data: bytes):
        self._data = memoryview(data)
        self.bits, self.n_ids, documents, blocks, mark = struct.unpack(_TAIL, data[-_TAIL_SIZE - 1:-1])
        if mark != _MARK:
            raise ValueError("not a token-id file")
        index = np.frombuffer(data, "<i8", 2 * documents + blocks, len(data) - _TAIL_SIZE - 1
                              - 8 * (2 * documents + blocks))
        self.doc_ids, self.ends, self.offsets = np.split(index, [documents, 2 * documents])

    def __len__(self) -> int:
        return len(self.doc_ids)

    def block(self, k: int) -> np.ndarray:
        count = min(BLOCK_IDS, self.n_ids - k * BLOCK_IDS)
        at = int(self.offsets[k])
        return unpack(self._data[at:at + (count * self.bits + 7) // 8], self.bits, count)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end`` of the file; only their blocks are unpacked."""
        first, last = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        parts = [self.block(k) for k in range(first, last)]
        return np.concatenate([np.zeros(0, np.uint32), *parts])[start - first * BLOCK_IDS:end - first * BLOCK_IDS]

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's k-th document."""
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def _write_blocks(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer)
        bits = max(1, (texts.vocabulary - 1).bit_length())
        rest, at, written = np.zeros(0, np.uint32), 0, 0
        doc_ids, ends, offsets = [], [], []

        def record(data: bytes) -> pa.RecordBatch:
            return pa.record_batch({"value": pa.array([data], pa.binary())})

        def block(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal at
            data = pack(ids, bits)
            offsets.append(at)
            at += len(data) + 1
            return record(data)

        for batch in batches:
            for part in slices(batch, "text"):
                ids, doc_ends = texts.encode_documents(part["text"])
                doc_ids.append(part["doc_id"].to_numpy(zero_copy_only=False).astype("<i8"))
                ends.append((written + doc_ends).astype("<i8"))
                written += len(ids)
                rest = np.concatenate([rest, ids])
                full = len(rest) // BLOCK_IDS * BLOCK_IDS
                for k in range(0, full, BLOCK_IDS):
                    yield block(rest[k:k + BLOCK_IDS])
                rest = rest[full:]
        if written:
            if len(rest):
                yield block(rest)
            index = np.concatenate([*doc_ids, *ends, np.array(offsets, "<i8")])
            documents = (len(index) - len(offsets)) // 2
            yield record(index.tobytes() + struct.pack(_TAIL, bits, written, documents, len(offsets), _MARK))
    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to files under ``path``, in ascending doc_id order.

    A null text counts as empty; every document ends with the end id, so none
    is without ids.  Repeated doc_ids are kept, next to each other, and a null
    doc_id is written as the smallest long.  An empty table gives no file with
    content.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(size // FILE_TEXT_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(_write_blocks(tokenizer), "value binary")
    # The cast keeps the bytes as they are.
    packed.select(F.col("value").cast("string").alias("value")).write.text(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            file = TokenFile(content.as_py())
            ends = file.ends.astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            sums, block, at = np.zeros(len(file), np.int64), np.zeros(0, np.uint32), 0
            for k, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
                if end > at + len(block):  # read on, from the block in which the document starts
                    at = start // BLOCK_IDS * BLOCK_IDS
                    block = file.ids(at, min(max(end, at + 16 * BLOCK_IDS), file.n_ids))
                sums[k] = zlib.crc32(block[start - at:end - at].astype("<u4"))
            yield pa.record_batch({"path": pa.array([path.as_py()] * len(file), pa.string()),
                                   "doc_id": pa.array(file.doc_ids.astype(np.int64)), "first": pa.array(starts),
                                   "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(sums)})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    found = stored(files.mapInArrow(_read_documents, "path string, doc_id long, first long, n_tokens long, "
                                                     "ids_crc32 long"), "token-index")
    # One row per file: files are large, so their running total is a small job.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    totals = (found.groupBy("path", number.alias("number")).agg(F.sum("n_tokens").alias("n"))
                   .select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped")))
    return found.join(totals, "path").select("doc_id", (F.col("skipped") + F.col("first")).alias("start"),
                                             "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list the documents read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path)
