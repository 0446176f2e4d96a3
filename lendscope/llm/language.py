"""Language of whole texts by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes.  A byte costs
minus log2 of its probability in the longest context that its language knows;
where the byte was never seen after a context, an escape leads to the next
shorter one, without the bytes already ruled out.  The counts are frozen after
learning, so all costs fit in one table and a text is scored by lookups.  The
language that needs the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lendscope.llm.storage import read_table
from lendscope.llm.tokens import slices

UNKNOWN = "und"
#: Learning reads about this many documents per language, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 400
ORDER = 3
_SLICE_BYTES = 2 << 20


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters without case, one for digits, one for all other ASCII; the rest as they are."""
    symbol = np.zeros(256, np.int64)
    for k in range(26):
        symbol[ord("a") + k] = symbol[ord("A") + k] = 1 + k
    symbol[ord("0"):ord("9") + 1] = 27
    symbol[128:] = np.arange(28, 156)
    return symbol


_SYMBOL = _symbols()
_SIZE = 156


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each after ``ORDER`` spaces, and where each begins."""
    padded = pc.binary_join_element_wise(" " * ORDER, pc.fill_null(texts.cast(pa.string()), ""), "")
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(padded.to_pylist()).encode(), np.uint8)
    return data, np.cumsum(sizes) - sizes


def _grams(symbols: np.ndarray, base: int) -> np.ndarray:
    """Each symbol with the ``ORDER`` symbols before it, as one number."""
    gram = symbols[:-ORDER].astype(np.int64)
    for k in range(1, ORDER + 1):
        gram = gram * base + symbols[k:len(symbols) - ORDER + k]
    return gram


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for part in slices(batch.filter(pc.equal(batch["lang"], lang)), "text", _SLICE_BYTES):
                gram, count = np.unique(_grams(_SYMBOL[_joined(part["text"])[0]], _SIZE), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang.as_py()] * len(gram), pa.string()),
                                       "gram": pa.array(gram), "n": pa.array(count.astype(np.int64))})


@dataclass
class LanguageModel:
    """Costs in bits: ``bits[contexts[last three symbols] * symbols + next symbol, language]``."""

    languages: list[str]
    symbol: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    def costs(self, texts: pa.Array) -> np.ndarray:
        """Code length of every text in every language."""
        data, first = _joined(texts)
        size = round(len(self.contexts) ** (1 / ORDER))
        symbols = self.symbol[data]
        gram = np.concatenate([np.zeros(ORDER, np.int64), _grams(symbols, size)])
        place = self.contexts[gram // size] * size + gram % size
        spaces = (first[:, None] + np.arange(ORDER)).ravel()
        place[spaces] = len(self.bits) - 1  # the spaces before a text cost nothing
        return np.stack([np.add.reduceat(self.bits[place, k], first, dtype=np.float64)
                         for k in range(len(self.languages))], axis=1)


def fit(counts: pd.DataFrame) -> LanguageModel:
    """The model of (lang, gram, n): how often each byte followed each context."""
    digits = np.stack([counts.gram.to_numpy() // _SIZE ** k % _SIZE for k in range(ORDER, -1, -1)])
    used = np.unique(np.append(digits, 0))  # symbols never seen count as the one for other ASCII
    size = len(used)
    digits = np.searchsorted(used, digits)
    symbol = np.where(np.isin(_SYMBOL, used), np.searchsorted(used, _SYMBOL), 0)
    languages = sorted(counts.lang.unique())
    language = np.searchsorted(languages, counts.lang.to_numpy(str))

    shorter = np.full((1, size, len(languages)), 1 / size)  # what is left when every context has escaped
    contexts = np.zeros(size ** ORDER, np.int32)
    tables, known = [], 0
    parent, above = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        context = np.zeros(digits.shape[1], np.int64)
        for k in range(ORDER - order, ORDER):
            context = context * size + digits[k]
        seen, row = np.unique(context, return_inverse=True)
        if order:  # the context without its first symbol
            parent = np.searchsorted(above, seen % size ** (order - 1))
        n = np.zeros((len(seen), size, len(languages)))
        np.add.at(n, (row, digits[ORDER], language), counts.n.to_numpy())
        below = shorter[parent]
        kinds, total = (n > 0).sum(axis=1, keepdims=True), n.sum(axis=1, keepdims=True)
        left = np.where(n > 0, 0, below)
        escape = kinds / np.maximum(total + kinds, 1) / np.maximum(left.sum(axis=1, keepdims=True), 1e-12)
        full = left.sum(axis=1, keepdims=True) < 1e-12  # nothing to escape to
        p = np.where(n > 0, n / np.where(full, total, total + kinds).clip(1), escape * left)
        shorter, above = np.where(total > 0, p, below), seen
        tables.append(shorter)
        longer = size ** (ORDER - order)
        every = (np.arange(longer)[:, None] * size ** order + seen).ravel()
        contexts[every] = known + np.tile(np.arange(len(seen)), longer)
        known += len(seen)
    bits = -np.log2(np.concatenate(tables).reshape(-1, len(languages)).clip(1e-12))
    return LanguageModel(languages, symbol, contexts,
                         np.concatenate([bits, np.zeros((1, len(languages)))]).astype(np.float32))


def learn(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Learn from labelled documents (doc_id, text, lang); None if there are none.

    About ``sample_documents`` texts per language are read whole; the counts
    that reach the driver are bounded by them.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(sample_documents)) / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    # One row per language, less than the model itself has; so texts are sampled where they are read.
    sample = labelled.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")
    counts = (sample.mapInArrow(_count_grams, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return fit(counts) if len(counts) else None


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                if model:
                    bits = model.costs(part["text"])
                    best = bits.argmin(axis=1)
                    scores = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    words = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)
                    words = words.to_numpy(zero_copy_only=False)
                    names = np.where(words, np.array(model.languages, object)[best], UNKNOWN)
                    scores = np.where(words, scores, 0.0)
                kept = [part.column(k) for k in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, "lang_pred", "score"])
    return run


def predict(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and text of ``docs`` with lang_pred and score.

    ``score`` is the language's share of the probability that all languages
    give the text.  A text that is null or has no letter is ``und`` with score
    0, and so is every text if there is no model.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    schema = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(_predict(model), schema)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that is kept for measuring accuracy and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    found = predict(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
