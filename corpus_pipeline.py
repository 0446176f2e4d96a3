"""A training corpus from raw documents: filtered by language, freed of copies and benchmark text, then packed.

Each stage takes (spark, docs, folder of the tables) and returns what the next
one works on.  All but the last return the columns of the documents table.  A
row with a null doc_id is never dropped as a copy or for benchmark text, and
rows that share a doc_id are kept or dropped together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import decontamination, exact_dedup, language, packing, simhash
from lendscope.llm.storage import read_table, stored

#: A document whose language is less certain than this is rejected.
LEAST_SCORE = 0.5


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    # Stored first, so that Spark knows the list's size when it chooses the join.
    return docs.join(stored(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with text in a language that the labelled ones teach; without labels, all with letters."""
    model = language.learn(docs.where(~language.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = [c for c in docs.columns if c != "text"]
    numbered = {f"column_{k}": F.col(f"`{c}`") for k, c in enumerate(others)}
    rows = docs.select("text", *[c.alias(k) for k, c in numbered.items()])
    found = language.predict(rows, model, tuple(numbered)).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    names = {c: k for k, c in zip(numbered, others)}
    return found.select(*[F.col(names.get(c, "text")).alias(c) for c in docs.columns])


def first_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"), "dropped-copies")


def first_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"), "dropped-near-copies")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.contained_items(docs, read_table(spark, source_dir, "benchmark"))
    return _without(docs, found, "contaminated")


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", first_copies),
    ("near duplicates", first_near_copies),
    ("benchmark text", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
