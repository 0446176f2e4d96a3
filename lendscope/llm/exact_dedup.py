"""Exact duplicates of whole texts, with frequent texts settled without a shuffle.

Misra-Gries counting (Spark's ``freqItems``) names a bounded number of texts
that may be frequent.  Their true counts and first documents are then found in
one aggregation, and those verified as frequent are broadcast, so that their
copies are settled where they are read.  The rest, in which no text is
frequent any more, is grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored

#: A text is frequent if it makes up this share of all rows; so at most 1 / FREQUENT texts are.
FREQUENT = 0.001


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    # Single spaces stay as they are, so only other runs are matched.
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                            r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), dropped ones too.

    Columns: doc_id, keep_id (the smallest doc_id with an equal text),
    group_size, kept, text_sha256 (of the normalised text).  Texts are equal
    if they are identical once runs of white space count as one space; a null
    text counts as empty.  If a doc_id repeats within a group, all of its rows
    are kept; a null doc_id is kept only if its group has no other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(normalised(F.col("text").cast("string")), 256)).alias("digest"))
    digests = stored(rows, "text-digests")
    maybe = (digests.select(F.hex("digest").alias("digest")).freqItems(["digest"], frequent)
                    .select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest")))
    total = digests.count()
    # Misra-Gries keeps at most 1 / frequent candidates, which bounds what is broadcast here and below.
    winners = stored(digests.join(F.broadcast(maybe), "digest")
                            .groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size"))
                            .where(F.col("group_size") >= max(2.0, frequent * total)), "frequent-texts")
    known = digests.join(F.broadcast(winners), "digest", "left")
    settled = known.where(F.col("group_size").isNotNull())
    rest = known.where(F.col("group_size").isNull()).select("doc_id", "digest")
    # Counted before they are shuffled, then joined, which Spark can split: a group never has to fit one task.
    groups = rest.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    others = rest.join(groups, "digest")
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
