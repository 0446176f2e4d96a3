"""Training sequences of a fixed number of tokens, filled with documents that share rare tokens.

Every document is cut at multiples of the window; these full windows are
sequences as they are.  What is left of each document (its rest, shorter than
a window) is dealt out over shards of bounded size: rests are shuffled once into the
order of MinHashes of their token ids, and every task cuts its part of this order into
shards, so that rests with much in common mostly meet, however many shards there are.  In a
shard an inverted index with BM25 weights answers each seed rest, by all of its token ids, with
its nearest unused neighbours, which fill the seed's window one by one; the last one is cut to
fit and its remainder stays available.  So only the last sequence of a shard
can need padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored
from lendscope.llm.tokens import encoder, slices

WINDOW = 1024
SHARD_TOKENS, SHARDS_A_TASK = 1 << 20, 4
K1, B = 1.2, 0.75
#: The most frequent token ids are scored from full rows with this many weights in all, others from lists.
COMMON_WEIGHTS = 1 << 21
#: Scores that are worked out ahead, over all seeds and rests.
SCORES = 1 << 18

#: Rests are ordered by this many MinHashes; the later ones order those that agree on the first.
MINHASHES = 4

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _contents(rests: list[np.ndarray]) -> list[bytes]:
    """The MinHashes of each rest's token ids, as bytes that sort like them."""
    if not rests:
        return []
    ids = np.concatenate(rests).astype(np.uint64)
    begins = np.cumsum([0, *map(len, rests[:-1])])
    least = np.empty((len(rests), MINHASHES), ">u4")
    for k in range(MINHASHES):
        mixed = (ids + np.uint64(k + 1 << 32)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
        least[:, k] = np.minimum.reduceat(mixed >> np.uint64(32), begins)
    return [row.tobytes() for row in least]


def id_type(vocabulary: int) -> str:
    """The type in which the ids of a vocabulary are stored."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _cut(tokenizer: str, window: int):
    """Full windows as finished pieces; the rest of each document with its ids, in as many bytes as the vocabulary needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        width = id_type(encoder(tokenizer).vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder(tokenizer).encode_documents(part["text"])
                rows, rests, begin = [], [], 0
                for doc_id, end in zip(part["doc_id"].to_pylist(), ends.tolist()):
                    for at in range(begin, end, window):
                        piece = ids[at:min(at + window, end)]
                        rest = len(piece) < window
                        if rest:
                            rests.append(piece)
                        rows.append((doc_id, at - begin, len(piece), 0 if rest else _crc(piece), end - begin,
                                     number, 0, piece.astype(width).tobytes() if rest else None))
                        number += 1
                    begin = end
                contents = iter(_contents(rests))
                columns = [*zip(*rows), [None if row[7] is None else next(contents) for row in rows]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k >= 7 else pa.int64()) for k, c in enumerate(columns)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "content"])
    return run


def in_shards(batches: Iterator[pa.RecordBatch], shard_tokens: int) -> Iterator[pa.Table]:
    """The rows in tables of about ``shard_tokens`` tokens, in order; what is left at the end joins the last one if it is small."""
    held, tokens = [], 0
    for batch in batches:
        ends = np.cumsum(batch["length"].to_numpy())
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            # Half a shard is kept back, so that no shard is smaller than that.
            cut = int(np.searchsorted(ends, done + 3 * shard_tokens // 2 - tokens, "right"))
            cut = max(cut, at if tokens else at + 1)
            held.append(batch.slice(at, cut - at))
            tokens += (int(ends[cut - 1]) if cut else 0) - done
            at = cut
            if at < batch.num_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                whole = max(1, int(np.searchsorted(np.cumsum(table["length"].to_numpy()), shard_tokens, "right")))
                yield table.slice(0, whole)
                held = table.slice(whole).to_batches()
                tokens = sum(sum(b["length"].to_pylist()) for b in held)
    if tokens:
        yield pa.Table.from_batches(held)


def _terms(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of every distinct token id in every text, ordered by text and term."""
    key = np.repeat(np.arange(len(ids), dtype=np.int64) << 32, [len(i) for i in ids]) | np.concatenate(ids)
    key, count = np.unique(key, return_counts=True)
    return key >> 32, key & 0xffffffff, count


def _ids(texts: pa.Array, width: str) -> list[np.ndarray]:
    return [np.frombuffer(t.as_py(), width) for t in texts]


def _count_terms(width: str):
    """In how many texts each token id occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                term, count = np.unique(_terms(_ids(batch["ids"], width))[1], return_counts=True)
                yield pa.record_batch({"term": pa.array(term), "texts": pa.array(count.astype(np.int64))})
    return run


def _fill(lengths: np.ndarray, neighbours, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (rest, start in the rest, length), each filled up to ``window`` while rests remain.

    ``neighbours(seed, left)`` gives unused rests, the nearest first; ``left``
    is what each rest still has to place.
    """
    left = lengths.copy()
    for seed in np.argsort(-lengths, kind="stable").tolist():
        if not left[seed]:
            continue
        room, row = window, []

        def place(k: int) -> None:
            nonlocal room
            take = min(room, int(left[k]))
            row.append((k, int(lengths[k] - left[k]), take))
            left[k] -= take
            room -= take

        place(seed)
        while room and left.any():
            near = neighbours(seed, left)
            fits = near[left[near] <= room]
            while len(fits):
                whole = int(np.searchsorted(np.cumsum(left[fits]), room, "right"))
                for k in fits[:whole].tolist():
                    place(k)
                fits = fits[whole:]
                fits = fits[left[fits] <= room]
            if room:  # nothing more fits whole: the nearest one that is left is cut
                rest = near[left[near] > 0]
                if len(rest):
                    place(int(rest[0]))
        yield row


def _pack(texts: dict[int, int], total: int, mean: float, window: int, shard_tokens: int, width: str):
    """Pack the rests of a task shard by shard; ``texts`` says in how many of all ``total`` rests a token id occurs."""
    idf = np.zeros(max(texts, default=0) + 1)
    for term, count in texts.items():
        idf[term] = np.log1p((total - count + 0.5) / (count + 0.5))

    def pack(table: pa.Table, first: int) -> tuple[pa.RecordBatch, int]:
        """The pieces of a shard, with sequences numbered from ``first``, and the next free number."""
        table = table.sort_by([("sequence_id", "ascending")])
        ids = _ids(table["ids"], width)
        lengths = np.array([len(i) for i in ids], np.int64)
        text, term, count = _terms(ids)
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[text] / mean))
        by_text = np.searchsorted(text, np.arange(len(ids) + 1))
        order = np.argsort(term, kind="stable")
        listed, listed_weight, sorted_terms = text[order], weight[order], term[order]
        known, begins, occurs = np.unique(sorted_terms, return_index=True, return_counts=True)
        common = np.zeros(len(known), bool)
        common[np.argsort(-occurs, kind="stable")[:COMMON_WEIGHTS // max(len(ids), 1)]] = True
        place = np.searchsorted(known, term)
        row = np.cumsum(common) - 1
        rows_of_common = np.zeros((int(common.sum()), len(ids)))
        frequent = common[place]
        rows_of_common[row[place[frequent]], text[frequent]] = weight[frequent]
        by_length = np.argsort(-lengths, kind="stable")
        rank = np.argsort(by_length)

        scores: dict[int, np.ndarray] = {}

        def score_common(seed: int, left: np.ndarray) -> np.ndarray:
            """What common ids add to each rest's score, worked out for the next few seeds at once."""
            if seed not in scores:
                scores.clear()
                at = int(rank[seed])
                later = by_length[at + 1:][left[by_length[at + 1:]] > 0]
                seeds = [seed, *later[:SCORES // len(ids)].tolist()]
                asked = np.zeros((len(seeds), len(rows_of_common)))
                for k, i in enumerate(seeds):
                    own = place[by_text[i]:by_text[i + 1]]
                    asked[k, row[own[common[own]]]] = 1
                scores.update(zip(seeds, asked @ rows_of_common))
            return scores[seed].copy()

        def neighbours(seed: int, left: np.ndarray) -> np.ndarray:
            own = place[by_text[seed]:by_text[seed + 1]]
            score = score_common(seed, left)
            rare = own[~common[own] & (occurs[own] > 1)]  # an id that only the seed has finds no other
            for a, n in zip(begins[rare].tolist(), occurs[rare].tolist()):
                score[listed[a:a + n]] += listed_weight[a:a + n]
            near = np.flatnonzero((score > 0) & (left > 0))
            if len(near):
                return near[np.argsort(-score[near], kind="stable")]
            return by_length[left[by_length] > 0]  # no token in common with any

        doc_id, start, tokens = (table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        rows = []
        for k, sequence in enumerate(_fill(lengths, neighbours, window), first):
            offset = 0
            for i, at, length in sequence:
                rows.append((doc_id[i], start[i] + at, length, _crc(ids[i][at:at + length]), tokens[i],
                             k * 2 + 1, offset))
                offset += length
        names = [c.split()[0] for c in _PIECE.split(", ")]
        return pa.record_batch({n: pa.array([r[c] for r in rows], pa.int64()) for c, n in enumerate(names)}), k + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = first = TaskContext.get().partitionId() << 38
        for k, table in enumerate(in_shards(batches, shard_tokens)):
            # The leading bits tell the task and the shard; from the 64th shard on, numbers just go on.
            pieces, number = pack(table, max(number, first + (min(k, 63) << 32)))
            yield pieces
    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``window`` tokens; one row per piece.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset (place in the sequence).  A
    document's ids end with the end id, so a null or empty text has one token.
    Rows with the same doc_id are packed on their own, null doc_ids too; an
    empty table gives no pieces.  Other columns are not read.

    A shard holds about ``shard_tokens`` tokens, whatever the table's size.
    Neighbours are sought within a shard; related rests may still be parted,
    the less often the more token ids they share.
    How many texts a token id occurs in is counted over all rests; that list
    is bounded by the vocabulary.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = stored(rows.mapInArrow(_cut(tokenizer, window), f"{_PIECE}, ids binary, content binary"), "token-windows")
    full = cut.where(F.col("ids").isNull()).withColumn("sequence_id", F.col("sequence_id") * 2).drop("ids", "content")
    rests = cut.where(F.col("ids").isNotNull())

    width = id_type(encoder(tokenizer).vocabulary)
    total, tokens = rests.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    terms = (rests.select("ids").mapInArrow(_count_terms(width), "term long, texts long")
                  .groupBy("term").agg(F.sum("texts").alias("texts")))
    texts = {r.term: r.texts for r in terms.collect()}
    # Copies have the same content, so the sequence_id spreads them over tasks.
    ordered = (rests.repartitionByRange(max(1, round(tokens / shard_tokens / SHARDS_A_TASK)), "content", "sequence_id")
                    .sortWithinPartitions("content", "sequence_id").drop("content"))
    packed = ordered.mapInArrow(_pack(texts, total, tokens / max(total, 1), window, shard_tokens, width), _PIECE)
    return full.unionByName(packed)


def run_pack_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer)
