"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie.

A fingerprint is a path of 64 bits in a trie.  Two tries are walked together,
node pair by node pair; a pair carries the number of bits in which its paths
differ and is given up as soon as that exceeds the budget.  The trie's upper
levels deal the work out: each subtrie meets the fingerprints of those
subtries whose paths are within the budget of its own.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored
from lendscope.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SUBTRIE_SIZE = 8192
_PAIRS_AT_ONCE = 1 << 19
#: For each place of a byte and each value of it, the bits that are set.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z count as lower case.  A bit is set if it is set in over half of the
    shingles' XXH64 values.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(itertools.islice(words, k, None) for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.uint16) * 256
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ _BITS * 2 > len(hashes)).ravel()).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "simhash": pa.array(np.array(found, np.uint64).view(np.int64))})
    return run


def near_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``left`` and ``right`` that differ in at most ``max_bits`` bits.

    Both are sorted and without repeats.  A trie node is a range of positions;
    the pairs of a level are split bit by bit, a bounded number at a time.
    """
    ones = [[np.concatenate([[0], np.cumsum(side >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
             for bit in range(64)] for side in (left, right)]
    todo = [(63, np.array([[0, len(left), 0, len(right), 0]], np.int64))] if len(left) and len(right) else []
    while todo:
        bit, nodes = todo.pop()
        if len(nodes) > _PAIRS_AT_ONCE:
            todo += [(bit, half) for half in np.array_split(nodes, 2)]
            continue
        if bit < 0:
            yield nodes[:, 0], nodes[:, 2]
            continue
        a, a_end, b, b_end, differ = nodes.T
        a_mid = a_end - (ones[0][bit][a_end] - ones[0][bit][a])
        b_mid = b_end - (ones[1][bit][b_end] - ones[1][bit][b])
        next_nodes = np.concatenate([np.stack(x, axis=1) for x in (
            (a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ),
            (a, a_mid, b_mid, b_end, differ + 1), (a_mid, a_end, b, b_mid, differ + 1))])
        keep = ((next_nodes[:, 0] < next_nodes[:, 1]) & (next_nodes[:, 2] < next_nodes[:, 3])
                & (next_nodes[:, 4] <= max_bits))
        todo.append((bit - 1, next_nodes[keep]))


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same smallest root, in place."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _link_subtrie(max_bits: int):
    """Links that connect one subtrie's own fingerprints and its visitors: fewer than there are fingerprints."""
    def run(table: pa.Table) -> pa.Table:
        values = table["simhash"].to_numpy().view(np.uint64)
        own = table["own"].to_numpy()
        home, visitors = np.sort(values[own]), np.sort(values[~own])
        both, roots = np.concatenate([home, visitors]), np.arange(len(values))
        for other, shift in ((home, 0), (visitors, len(home))):
            for a, b in near_pairs(home, other, max_bits):
                _join_roots(roots, a, b + shift)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"src": both[linked].view(np.int64), "dst": both[roots[linked]].view(np.int64)})
    return run


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                      subtrie_size: int = SUBTRIE_SIZE) -> DataFrame:
    """Links (src, dst) that connect all distinct ``simhash`` values within ``max_bits`` bits of each other."""
    total = fingerprints.count()
    depth = min(24, max(0, math.ceil(math.log2(max(total, 1) / subtrie_size))))
    masks = [sum(1 << k for k in bits) for n in range(min(max_bits, depth) + 1)
             for bits in itertools.combinations(range(depth), n)]
    path = F.shiftrightunsigned("simhash", 64 - depth) if depth else F.lit(0).cast("long")
    met = (fingerprints.withColumn("path", path)
                       .withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
                       .withColumn("subtrie", F.col("path").bitwiseXOR(F.col("mask")))
                       .where(F.col("subtrie") <= F.col("path")))  # each pair of subtries meets once
    return (met.select("subtrie", "simhash", (F.col("mask") == 0).alias("own"))
               .groupBy("subtrie").applyInArrow(_link_subtrie(max_bits), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the
    smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits, the document's own included.  Texts that are null or
    without words have fingerprint zero, which links like any other.  Equal
    fingerprints are joined as one.  Rows with a null doc_id belong to a
    component but never name it, unless all of its ids are null.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints = stored(rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, simhash long"), "fingerprints")
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct.select("simhash"), max_bits))
    members = (distinct.join(components, distinct["simhash"] == components["vertex"], "left")
                       .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("simhash", "component_id")
    return prints.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
