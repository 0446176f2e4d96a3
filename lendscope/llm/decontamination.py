"""Benchmark items that stand inside documents, found by MinHash and verified exactly.

Items are short and documents long, so similarity says little and containment
is searched: the share of an item's word shingles that a document has.  Items
are partitioned by size.  A size class fixes how many of an item's smallest
shingle hashes (its bottom-k MinHash sketch) are looked up in the documents:
one more than the shingles that a match may lack, so every item that is
contained shares a hash of its sketch with the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def word_shingles(text: str, size: int) -> Column:
    """Hashes of all ``size``-word shingles of a text, repeats included.

    Words are runs of letters and digits in lower case.  A text with fewer
    words is one shingle, a text without words has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(words: Column) -> Column:
        last = F.greatest(F.size(words) - size + 1, F.lit(1))
        return (F.when(F.size(words) == 0, F.array().cast("array<bigint>"))
                 .otherwise(F.transform(F.sequence(F.lit(1), last),
                                        lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))))
    # The words are bound once, so that they aren't split anew for every shingle.
    return F.element_at(F.transform(F.array(words), hashed), 1)


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(item_key, hash) for the smallest shingle hashes of each item; ``items`` has item_key and shingles."""
    n = F.size("shingles")
    # Sizes up to the next power of two make one class; its largest item sets the sketch size.
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(n, F.lit(1)))))
    lacking = F.floor((1 - containment) * largest + 1e-9).cast("int")
    return items.select("item_key", F.explode(F.slice(F.sort_array("shingles"), F.lit(1), lacking + 1)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and the benchmark items inside them.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A pair is
    returned if the document has at least ``containment`` of the item's
    distinct shingles.  An item with fewer words than a shingle is found only
    in a document with just these words; texts that are null or without words
    are in no pair, and neither are rows with a null id.  Items with equal
    shingles are searched once and listed each; repeated rows give one pair.
    """
    listed = (items.select(F.col("item_id"), F.array_distinct(word_shingles("text", shingle_words)).alias("shingles"))
                   .where((F.size("shingles") > 0) & F.col("item_id").isNotNull())
                   .withColumn("item_key", F.xxhash64(F.sort_array("shingles"))))
    listed = stored(listed.distinct(), "benchmark-items")
    distinct = listed.groupBy("item_key").agg(F.first("shingles").alias("shingles"))
    shingles = F.array_distinct(word_shingles("text", shingle_words))
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    # Joins on shingle hashes; Spark broadcasts the items only if they are measured to be small.
    wanted = distinct.select("item_key", F.size("shingles").alias("n"), F.explode("shingles").alias("hash"))
    hits = stored(texts.select("doc_id", F.explode(shingles).alias("hash"))
                       .join(wanted.select("hash").distinct(), "hash", "left_semi").distinct(), "benchmark-hits")
    # Only documents that have a hash of an item's sketch are compared with the item.
    candidates = stored(hits.join(sketches(distinct, containment), "hash").select("doc_id", "item_key").distinct(),
                        "benchmark-candidates")
    verified = (candidates.join(wanted, "item_key").join(hits, ["doc_id", "hash"]).groupBy("doc_id", "item_key", "n")
                          .agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= F.col("n") * containment))
    return (verified.join(listed.select("item_key", "item_id"), "item_key")
                    .select("doc_id", "item_id", (F.col("shared") / F.col("n")).alias("containment")).distinct())


def run_contained_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items inside any document."""
    return contained_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
