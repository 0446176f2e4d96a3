"""Phrases whose words occur together more often than their parts would by chance.

Phrases are counted one length after the other.  The units of a pass are the
frequent phrases of the last one, at first single words; two units that overlap
in all but one word make a phrase that is a word longer.  A phrase can only be
frequent if both of its units are, so other places in the texts are left out.

Tasks count pairs of units by direct address.  The most frequent units are
numbered by rank, and the square of their pairs is cut into tiles: a tile that
holds many of a task's pairs is counted into a dense table, all other pairs are
sorted and counted in runs.  Spark adds up the tasks' counts.  Most rows of that
shuffle are pairs of ranked units: they travel as their place in the square, as
two hashes do not compress.

Units are known to the tasks by 64-bit hashes.  What each task gets is bounded:
the ranks of the most frequent units and a bit table of all frequent ones.
Where units share a bit, some pairs are counted in vain and dropped later.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored
from lendscope.llm.tokens import slices

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
NO_LANGUAGE = "und"

#: Units with a rank of their own, and the side of a tile of their pairs.
RANKED, SIDE = 65_536, 512
#: A tile is dense if it has a pair for every so many cells.
CELLS_A_PAIR = 8
#: The bit table of frequent units has 2 ** FILTER_BITS bits.
FILTER_BITS = 25
#: Pairs counted at once, bytes split at once, and words a task remembers.
BUFFERED, PART, KNOWN_WORDS = 4_000_000, 1 << 20, 500_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"." * len(_ENDS) + b" ")
_END = b"."


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in order, in lists of bounded size; a full stop ends each piece."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART)
        end = len(text) if end < 0 else end
        yield text[at:end].translate(_PLAIN).replace(_END, b" . ").split()
        at = end
    yield [_END]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, texts) of bounded size."""
    for batch in batches:
        for part in slices(batch, "text"):
            languages = part["lang"].to_pylist()
            texts = part["text"].cast(pa.binary()).to_pylist()
            for lang in dict.fromkeys(languages):
                yield lang, [t for t, own in zip(texts, languages) if own == lang and t]


def word_id(lang: str, word: bytes) -> int:
    """The id of a word of a language, as a signed number; 0 stands for the end of a piece."""
    if word == _END:
        return 0
    value = xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang)) or 1
    return value - (1 << 64) if value >> 63 else value


class _Ids(dict):
    """Ids of the words of one language, worked out once."""

    def __init__(self, lang: str):
        super().__init__()
        self.lang = lang

    def __missing__(self, word: bytes) -> int:
        value = self[word] = word_id(self.lang, word)
        return value


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of the phrases that pairs of units make; 0 where either is 0."""
    a, b = left.view(np.uint64), right.view(np.uint64)
    mixed = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.where((a == 0) | (b == 0), np.uint64(0), (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, id, n) of every word; the row without a word has the number of all words."""
    counts: dict[str, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(_END, None)
            words = [None, *found]
            ids = [0, *(word_id(lang, w) for w in found)]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(words)), "word": pa.array(words, pa.binary()),
                "id": pa.array(ids, pa.int64()), "n": pa.array([found.total(), *found.values()], pa.int64())})
        counts.clear()

    for lang, texts in _texts(batches):
        found = counts.setdefault(lang, Counter())
        for text in texts:
            for words in split_words(text):
                found.update(words)
        if sum(map(len, counts.values())) > KNOWN_WORDS:
            yield from flush()
    yield from flush()


@dataclass(frozen=True)
class Units:
    """Frequent phrases of one length as tasks know them."""

    #: Ids of the most frequent ones in order of size, and their ranks.
    ids: np.ndarray
    ranks: np.ndarray
    #: One bit for the leading bits of every id.
    bits: np.ndarray

    def known(self, ids: np.ndarray) -> np.ndarray:
        place = ids.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """Ranks from 0, or -1 for all but the most frequent units."""
        place = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[place] == ids, self.ranks[place], -1)

    def numbered(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ranked units as (place in the square, 0); others keep their ids, which are never 0."""
        a, b = self.rank(left), self.rank(right)
        ranked = (a >= 0) & (b >= 0)
        return np.where(ranked, a * RANKED + b, left), np.where(ranked, 0, right)

    def named(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pairs that ``numbered`` made."""
        left, right = a.copy(), b.copy()
        ranked = b == 0
        by_rank = self.ids[np.argsort(self.ranks)]
        left[ranked], right[ranked] = by_rank[a[ranked] // RANKED], by_rank[a[ranked] % RANKED]
        return left, right


def _units(phrases: DataFrame) -> Units:
    ranked = phrases.orderBy(F.desc("n"), "id").limit(RANKED).select("id").toArrow()["id"].to_numpy()
    order = np.argsort(ranked)
    place = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    # At most 2 ** FILTER_BITS / 64 rows, however many phrases there are.
    table = (phrases.groupBy(F.shiftrightunsigned(place, 6).alias("at"))
                    .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                  place.bitwiseAND(63).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return Units(ranked[order], order, bits.view(np.uint64))


def count_pairs(left: np.ndarray, right: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct pair of units and how often it occurs."""
    a, b = units.rank(left), units.rank(right)
    ranked = (a >= 0) & (b >= 0)
    tiles = RANKED // SIDE
    tile = np.where(ranked, a // SIDE * tiles + b // SIDE, tiles * tiles)
    dense = np.bincount(tile, minlength=tiles * tiles + 1) * CELLS_A_PAIR >= SIDE * SIDE
    dense[-1] = False
    by_rank = units.ids[np.argsort(units.ranks)]
    found = []
    for t in np.flatnonzero(dense):
        inside = tile == t
        table = np.bincount(a[inside] % SIDE * SIDE + b[inside] % SIDE, minlength=SIDE * SIDE)
        cells = np.flatnonzero(table)
        found.append((by_rank[t // tiles * SIDE + cells // SIDE], by_rank[t % tiles * SIDE + cells % SIDE], table[cells]))
    sparse = ~dense[tile]
    places, counts = np.unique((a * RANKED + b)[sparse & ranked], return_counts=True)
    found.append((by_rank[places // RANKED], by_rank[places % RANKED], counts))
    left, right = left[~ranked], right[~ranked]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))[:len(left)]
    found.append((left[starts], right[starts], np.diff(np.append(starts, len(left)))))
    return tuple(np.concatenate(column) for column in zip(*found))


def _count_phrases(length: int, shared):
    """(a, b, n): how often two frequent phrases of ``length - 1`` words, as ``numbered``, follow each other one word apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, known = shared.value, {}
        pairs, held = [], 0

        def flush() -> pa.RecordBatch:
            left, right, n = count_pairs(*(np.concatenate(side) for side in zip(*pairs)), units)
            a, b = units.numbered(left, right)
            return pa.record_batch({"a": pa.array(a), "b": pa.array(b), "n": pa.array(n.astype(np.int64))})

        for lang, texts in _texts(batches):
            if sum(map(len, known.values())) > KNOWN_WORDS:
                known.clear()
            ids = known.setdefault(lang, _Ids(lang))
            words = [np.fromiter(map(ids.__getitem__, part), np.int64, len(part)) for t in texts for part in split_words(t)]
            if not words:
                continue
            place = np.concatenate(words)
            for _ in range(length - 2):
                place = joined(place[:-1], place[1:])
            good = (place != 0) & units.known(place)
            both = np.flatnonzero(good[:-1] & good[1:])
            pairs.append((place[both], place[both + 1]))
            held += len(both)
            if held > BUFFERED:
                yield flush()
                pairs, held = [], 0
        if held:
            yield flush()
    return run


def _name_pairs(shared):
    """(id, a, b, n): the ids of a phrase and of its two units."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = shared.value.named(batch["a"].to_numpy(), batch["b"].to_numpy())
            yield pa.record_batch({"id": pa.array(joined(a, b)), "a": pa.array(a), "b": pa.array(b), "n": batch["n"]})
    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language, and all words per language.

    The first table has lang, phrase, words (their number) and n, the second lang and n.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang")).where("text is not null")
    counts = (texts.mapInArrow(_count_words, "lang string, word binary, id long, n long")
                   .groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= least) | F.col("word").isNull()))
    words = stored(counts.select("lang", F.col("word").cast("string").alias("phrase"), "id", "n"), "words")
    totals = words.where("phrase is null").select("lang", "n")
    last = words.where("phrase is not null")
    levels = [last.select("lang", "phrase", F.lit(1).alias("words"), "n")]
    for length in range(2, longest + 1):
        if last.isEmpty():
            break
        shared = spark.sparkContext.broadcast(_units(last))
        pairs = (texts.mapInArrow(_count_phrases(length, shared), "a long, b long, n long")
                      .groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        first = last.select("lang", F.col("id").alias("a"), F.col("phrase").alias("before"))
        second = last.select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("word"))
        named = pairs.mapInArrow(_name_pairs(shared), "id long, a long, b long, n long").join(first, "a").join(second, "b")
        last = stored(named.select("lang", F.concat_ws(" ", "before", "word").alias("phrase"), "id", "n"), "phrases")
        levels.append(last.select("lang", "phrase", F.lit(length).alias("words"), "n"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: lang, phrase, words, a, l, r, n, score.

    a, l and r count the phrase, the part before the cut and the part after
    it; the score is 1000 times the ratio of a to what l and r would give by
    chance among n words, rounded down.
    """
    part = phrases.select("lang", "phrase", "n")
    cuts = (phrases.where("words > 1").withColumnRenamed("n", "a")
                   .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
                   .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
                   .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    sides = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
                 .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
                 .join(totals, "lang"))
    # Twenty digits a factor: products keep all of theirs up to 38.
    score = F.expr("cast(1000 * cast(a as decimal(20, 0)) * cast(n as decimal(20, 0)) as decimal(38, 0)) "
                   "div cast(cast(l as decimal(20, 0)) * cast(r as decimal(20, 0)) as decimal(38, 0))")
    weakest = sides.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang) by score: lang, rank, phrase, a, l, r, n, score.

    A phrase that only occurs inside one and the same longer phrase is left
    out.  Ties go to the more frequent phrase, then by the phrase's bytes.  Null and
    empty texts have no words; documents without a language form one of their
    own.  Repeated rows count each time.  An empty table gives no phrases.
    Other columns are not read.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    scored = score_phrases(phrases, totals)
    # An inner phrase is never rarer than the outer one, so comparing with one word more is enough.
    longer = phrases.where("words > 2")
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    covered = longer.select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("a"))
    kept = scored.join(covered, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading collocations of each language in all documents."""
    return collocations(read_table(spark, source_dir, "documents"))
