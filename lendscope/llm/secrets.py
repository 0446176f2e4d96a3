"""Secrets in texts: known forms by pattern, others by how random they look.

Two Markov models give the chance of each character after the one before it:
one for random strings, one for ordinary identifiers.  A long string is a
secret if its log-likelihood ratio per character exceeds a threshold.  The
models are character pair counts, so the table that scores strings is bounded
by the alphabet.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table

#: Known forms: name, pattern, group that must be long, its least length.
KNOWN = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
#: Strings that the models judge: long runs of these characters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least mean log-likelihood ratio per character, in bits.
THRESHOLD = 1.5
#: Learning reads about this many documents, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 4000
#: Random strings made of each document learned from.
DIGESTS = 4


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match); places count characters from 0.

    Cutting the text at the same matches gives what lies between them, so
    places follow from running sums of lengths.  These are kept in blocks of about
    the square root of the number of matches: a single growing array would be
    copied for every match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda sum_, p: sum_ + F.length(p["before"]) + F.length(p["match"]))

    def blocks(pairs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / size).cast("int")),
                           lambda k: F.slice(pairs, k * size + 1, size))

    def spans(blocks: Column) -> Column:
        def placed(lengths: Column) -> Column:
            def of_block(block: Column, k: Column) -> Column:
                before = F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda sum_, n: sum_ + n)
                return F.aggregate(block, F.struct(before.alias("at"), empty.alias("spans")), add, lambda acc: acc["spans"])
            return F.flatten(F.transform(blocks, of_block))
        return _bound(F.transform(blocks, total), placed)

    # The piece after the last match has none of its own.
    whole = F.filter(pairs, lambda p: p["match"].isNotNull())
    return F.when(text.rlike(pattern), _bound(_bound(whole, blocks), spans)).otherwise(empty)


def known_spans(text: Column) -> list[tuple[str, Column]]:
    """For each known form, its spans that are long enough."""
    def long_enough(pattern: str, group: int, least: int):
        return lambda span: F.length(F.regexp_extract(span["match"], pattern, group)) >= least

    # A short hexadecimal run or key never contains a long one, so only long ones are searched.
    searched = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
    return [(name, F.filter(matches(text, searched.get(name, pattern)), long_enough(pattern, group, least)))
            for name, pattern, group, least in KNOWN]


def _pairs(strings: DataFrame) -> DataFrame:
    """(secret, a, b, n): how often character b follows a, as places in the alphabet."""
    places = F.transform(F.split("string", ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return (strings.select("secret", places.alias("p"))
                   .select("secret", F.explode(F.arrays_zip(F.slice("p", 1, F.size("p") - 1).alias("a"),
                                                            F.slice("p", 2, F.size("p") - 1).alias("b"))).alias("x"))
                   .where("x.a >= 0 and x.b >= 0")
                   .groupBy("secret", "x.a", "x.b").agg(F.count(F.lit(1)).alias("n")))


def learn(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs from labelled strings (string, secret).

    Strings shorter than two characters or null teach nothing.  Counts start
    at one; without samples all ratios are zero.
    """
    size = len(ALPHABET)
    counts = _pairs(samples.where("length(string) > 1 and secret is not null"))
    seen = {(r.secret, r.a, r.b): r.n for r in counts.collect()}  # at most two rows per pair of characters
    totals: dict[tuple[bool, int], int] = {}
    for (secret, a, _), n in seen.items():
        totals[secret, a] = totals.get((secret, a), 0) + n

    def chance(secret: bool, a: int, b: int) -> float:
        return (seen.get((secret, a, b), 0) + 1) / (totals.get((secret, a), 0) + size)

    return [log2(chance(True, a, b) / chance(False, a, b)) for a in range(size) for b in range(size)]


def randomness(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair; a run of one character counts as one, since rulers are no secrets."""
    table, string = F.lit(ratios), F.regexp_replace(string, r"(.)\1{2,}", "$1")

    def add(acc: Column, c: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), c) - 1
        ratio = F.when(acc["last"] >= 0, F.get(table, acc["last"] * len(ALPHABET) + place)).otherwise(0.0)
        return F.struct(place.alias("last"), (acc["sum"] + ratio).alias("sum"))

    first = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(string, ""), first, add, lambda acc: acc["sum"]) / F.greatest(F.length(string) - 1, F.lit(1))


def sample_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled strings of about ``documents`` documents.

    Secrets are the values of known forms and, since these are few and mostly
    hexadecimal, the documents' digests in base 64, which are as random as keys.
    Ordinary strings are the other words, alone and joined to names
    as code and addresses join them.
    """
    share = documents / max(docs.count(), 1)
    text = F.coalesce(F.col("text"), F.lit(""))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    known = F.flatten(F.array(*[F.transform(spans, lambda s: F.regexp_extract(s["match"], r"[^:=\x20\"']+$", 0))
                                for _, spans in known_spans(text)]))
    digests = F.transform(F.array(*map(F.lit, range(DIGESTS))),
                          lambda k: F.substring(F.base64(F.unhex(F.sha2(F.concat(text, k.cast("string")), 256))), 1, 40))
    other = text
    for _, pattern, _, _ in KNOWN[:2]:
        other = F.regexp_replace(other, pattern, " ")
    other = F.regexp_replace(other, "[0-9a-f]{16,}", " ")
    three = r"\b([A-Za-z0-9]+)[^A-Za-z0-9]+([A-Za-z0-9]+)[^A-Za-z0-9]+([A-Za-z0-9]+)"
    names = F.concat_ws(" ", F.regexp_replace(F.initcap(other), three, "$1$2$3"), *[F.regexp_replace(other, three, name) for name in ("$1_$2/$3", "$1-$2-$3")])
    ordinary = F.regexp_extract_all(F.concat_ws(" ", other, names), F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    # Exploded on their own: a label beside the array would be copied with all of it for every string.
    return (sample.select(F.explode(F.concat(known, digests)).alias("string")).withColumn("secret", F.lit(True))
                  .unionByName(sample.select(F.explode(ordinary).alias("string")).withColumn("secret", F.lit(False))))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 s["end"].alias("end")))


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, and spans as an array of (start, kind, end).

    Known forms come as assign, access and hex; random strings that overlap
    none of them as random; only runs of 16 characters or more are judged.  Spans are ordered by start, then kind as listed.
    A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    spans = [_of_kind(found, k) for k, (_, found) in enumerate(known_spans(F.col("text")))]
    rows = rows.withColumn("known", F.array_sort(F.concat(*spans)))
    likely = F.filter(matches(F.col("text"), CANDIDATE), lambda s: randomness(s["match"], ratios) > threshold)
    fresh = F.filter(likely, lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return rows.select("doc_id", "known", F.array_sort(F.concat("known", _of_kind(fresh, len(KNOWN)))).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(n) for n, *_ in KNOWN], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def run_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the known ones and the list of all."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn(sample_strings(docs)))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, (name, *_) in enumerate(KNOWN)]
    return found.select("doc_id", *counts, F.sha2(_listed("known"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
