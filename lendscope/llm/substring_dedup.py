"""Repeated passages across documents, found by fingerprints of word windows.

A passage is ``WINDOW`` consecutive words.  Every window that may repeat gets
fingerprints of its first 4, 16 and ``WINDOW`` words.  Spark's range
partitioning cuts their order where memory asks for it, so frequent beginnings
are split further than rare ones.  Windows that agree on all fingerprints are
taken as equal, and the smallest document keeps the passage.  No suffix tree is
built: all passages sought have one length, so equal windows are enough.

Most windows are never compared: each window has an anchor, the smallest
fingerprint among its 25-word runs, and equal windows have equal anchors.  Only
windows whose anchor occurs in two documents can repeat.  Copies of whole
documents are settled before: all of their windows start in the first copy.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored
from lendscope.llm.tokens import slices

WINDOW = 50
ANCHOR_WORDS = 25
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE_BYTES = 4 << 20


def words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.split()


class WordRuns:
    """Fingerprints of runs of consecutive words, over several texts at once."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
        self.sizes = np.add.reduceat(real.astype(np.int64), np.cumsum(sizes) - sizes)
        self.ends = np.cumsum(self.sizes)
        each = hashes[codes[real]]
        self._scale = np.full(len(each) + 1, _INVERSE)
        self._scale[0] = 1
        np.multiply.accumulate(self._scale, out=self._scale)
        power = np.full(len(each), _BASE)
        power[:1] = 1
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * np.multiply.accumulate(power))])

    def fingerprints(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` words from each place on, as far as there are as many."""
        n = max(0, len(self._sums) - length)
        found = (self._sums[length:] - self._sums[:n]) * self._scale[:n]
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            found = (found ^ found >> np.uint64(shift)) * np.uint64(factor)
        return found ^ found >> np.uint64(33)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a window lies in one text, and the anchor of each."""
        least, width, runs = self.fingerprints(ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
        while width * 2 <= runs:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if runs > width:
            least = np.minimum(least[:width - runs], least[runs - width:])
        begins = self.ends - self.sizes
        count = np.maximum(self.sizes - window + 1, 0)
        places = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        return places, least[places].view(np.int64)


def _document(batch: pa.RecordBatch) -> dict:
    return {"row": batch["row"], "doc_id": batch["doc_id"]}


def _summaries(window: int):
    """Per document its words' count and digest, and its distinct anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                runs = WordRuns(part["text"])
                places, anchors = runs.anchors(window)
                cuts = np.searchsorted(places, runs.ends - runs.sizes)
                own = [np.unique(a) for a in np.split(anchors, cuts[1:])]
                digests = [hashlib.sha256(b" ".join(words((t.as_py() or "").encode()))).hexdigest()
                           for t in part["text"]]
                yield pa.record_batch(_document(part) | {
                    "n_words": pa.array(runs.sizes), "kept_sha256": pa.array(digests, pa.string()),
                    "anchors": pa.array(own, pa.list_(pa.int64()))})
    return run


def _suffixes(window: int):
    """The suffixes at windows with one of the document's repeated anchors, placed by their first words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                runs = WordRuns(part["text"])
                places, anchors = runs.anchors(window)
                document = np.searchsorted(runs.ends, places, side="right")
                repeated = np.unique(part["anchors"].flatten().to_numpy(zero_copy_only=False))
                keep = np.isin(anchors, repeated)
                places, document = places[keep], document[keep]
                few, more = (runs.fingerprints(k)[places] for k in (4, 16))
                prefix = few >> np.uint64(32) << np.uint64(32) | more >> np.uint64(32)
                yield pa.record_batch({k: v.take(pa.array(document)) for k, v in _document(part).items()} | {
                    "start": pa.array((places - (runs.ends - runs.sizes)[document]).astype(np.int32)),
                    "prefix": pa.array(prefix.view(np.int64)),
                    "passage": pa.array(runs.fingerprints(window)[places].view(np.int64))})
    return run


def _runs_of_equals(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(prefix, passage, first document, last document) of each run of equal suffixes in an ordered batch."""
    prefix, passage, first, last = (batch[c].to_numpy() for c in ("prefix", "passage", "first_id", "last_id"))
    begins = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (passage[1:] != passage[:-1])]))
    return prefix[begins], passage[begins], np.minimum.reduceat(first, begins), np.maximum.reduceat(last, begins)


_NODE = ("prefix", "passage", "first_id", "last_id")


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal suffixes within a task, so that a frequent passage is a few rows when it is dealt out."""
    held, rows = [], 0

    def merged() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).select(["prefix", "passage", "doc_id"])
        table = table.sort_by([("prefix", "ascending"), ("passage", "ascending")]).combine_chunks()
        batch = table.append_column("first_id", table["doc_id"]).append_column("last_id", table["doc_id"]).to_batches()[0]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _runs_of_equals(batch)], list(_NODE))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows > 1_000_000:
            yield merged()
            held, rows = [], 0
    if held:
        yield merged()


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk one subtree in order: its nodes as deep as a passage with suffixes of two documents."""
    last = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        if last is not None:  # the last node of a batch may go on in the next
            batch = last if batch is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            final = batch is last
        elif batch is None:
            return
        else:
            final = False
        nodes = pa.RecordBatch.from_arrays([pa.array(c) for c in _runs_of_equals(batch)], list(_NODE))
        done = nodes if final else nodes.slice(0, len(nodes) - 1)
        last = nodes.slice(len(nodes) - 1)
        yield done.filter(pc.less(done["first_id"], done["last_id"])).select(list(_NODE[:3]))


def _without_passages(window: int):
    """Remove the words that the windows at ``starts`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                own = words((text.as_py() or "").encode())
                at = starts.values.to_numpy()
                change = np.bincount(at, minlength=len(own) + 1) - np.bincount(at + window, minlength=len(own) + 1)
                keep = np.cumsum(change)[:len(own)] == 0
                removed.append(len(own) - int(keep.sum()))
                digests.append(hashlib.sha256(b" ".join(itertools.compress(own, keep.tolist()))).hexdigest())
            yield pa.record_batch({"row": batch["row"], "n_removed": pa.array(removed, pa.int64()),
                                   "new_sha256": pa.array(digests, pa.string())})
    return run


def summarise(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words, digest and anchors of ``docs`` (row, doc_id, text), and whether all words repeat an earlier document."""
    found = stored(docs.mapInArrow(_summaries(window), "row long, doc_id long, n_words long, kept_sha256 string, "
                                                       "anchors array<long>"), "passage-summaries")
    firsts = found.groupBy("kept_sha256").agg(F.min("doc_id").alias("first_id"))
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    return stored(found.join(firsts, "kept_sha256").select(
        "row", "doc_id", "n_words", "kept_sha256", copy.alias("copy"), F.when(~copy, F.col("anchors")).alias("anchors")),
        "passage-anchors")


def repeated_passages(docs: DataFrame, summaries: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Windows of ``docs`` that also start in a document with a smaller doc_id, whole copies left out.

    Returns (row, starts: word places of such windows) and the texts that may hold any.
    """
    anchors = summaries.select("row", "doc_id", F.explode("anchors").alias("anchor"))
    shared = stored(anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                           .where("a < b").select("anchor"), "shared-anchors")
    wanted = stored(anchors.join(shared, "anchor", "left_semi").groupBy("row")
                           .agg(F.collect_set("anchor").alias("anchors")), "documents-with-shared-anchors")
    texts = stored(docs.join(wanted, "row"), "passage-texts")

    suffixes = stored(texts.mapInArrow(_suffixes(window), "row long, doc_id long, start int, prefix long, passage long"),
                      "suffixes")
    node = "prefix long, passage long, first_id long"
    nodes = stored(suffixes.mapInArrow(_local_nodes, f"{node}, last_id long")
                           .repartitionByRange("prefix", "passage").sortWithinPartitions("prefix", "passage")
                           .mapInArrow(_deep_nodes, node), "suffix-nodes")
    later = suffixes.join(nodes, ["prefix", "passage"]).where(F.col("doc_id") > F.col("first_id"))
    return stored(later.groupBy("row").agg(F.collect_set("start").alias("starts")), "repeated-windows"), texts


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept_sha256.

    A word is removed if it lies in ``window`` consecutive words that also
    start in a document with a smaller doc_id, judged on the input.  The
    digest is of the kept words joined by one space.  A null text has no
    words.  A null doc_id counts as the largest; rows with the same doc_id
    never take words from each other.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"),
                       F.col("text").cast("string").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    summaries = summarise(rows, window)
    starts, texts = repeated_passages(rows, summaries, window)
    marked = texts.select("row", "text").dropDuplicates(["row"]).join(starts, "row")
    changed = marked.mapInArrow(_without_passages(window), "row long, n_removed long, new_sha256 string")
    return summaries.join(changed, "row", "left").select(
        F.when(F.col("doc_id") != last, F.col("doc_id")).alias("doc_id"), "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("new_sha256", "kept_sha256"))
         .alias("kept_sha256"))


def run_remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words that repeat across documents, removed from all but the first."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents"))
