"""Personal data in texts: email and IP addresses, card and phone numbers, also in disguise.

Plain identifiers are found by pattern.  For disguised ones, transducers rewrite
the text step by step: look-alike characters become plain ones, "at" and "dot"
become @ and ., digits spelled as words become digits.  Each step remembers its
edits, so an identifier found in the rewritten text is traced back through them
and reported where it stands in the source.

All patterns take time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import bisect
import functools
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import read_table
from lendscope.llm.tokens import slices

KINDS = ("email", "ip", "card", "phone")

# ------------------------------------------------------------ plain identifiers

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in _DOMAIN.finditer(text):
        # The name before the sign, as far back as the last address; what lies between is looked at once.
        before = text[end:m.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name:
            yield m.start() - name, m.end()
            end = m.end()


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers written plainly, by kind and start."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0")
                                                                for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# ------------------------------------------------------------ disguises

#: Letters of other alphabets and the Latin ones they look like.
LOOK_ALIKES = str.maketrans("АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν", "ABESIJKMHOPCTXYaesijopcxydhABEZHIKMNOPTYXopv")
SPACES = "\u00a0\u2007\u2009\u202f\u3000"
#: Digits as words in English, German, French and Spanish, by value.
SPELLED = ("zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
           "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve")
#: Ends of host names that make "name at host dot end" an address.
TOP_LEVEL = "com|org|net|edu|gov|info|biz|io|dev|app|eu|uk|us|ca|au|de|ch|fr|be|es|mx|it|nl|pl|br|in|id|jp"

_VALUES = {word: str(value) for value, words in enumerate(SPELLED) for word in words.split()} | {"plus": "+"}
_WORD = "|".join(_VALUES)
_SPELLED_WORD = re.compile(rf"\bplus[ -]|\b(?:{_WORD})\b", re.I)
#: Three spelled digits or more with figures between them; texts without three next to each other are not searched.
_SPELLED_RUN = re.compile(rf"\b(?:plus[ -])?(?:[0-9]+[ -])?(?:{_WORD})(?:[ -]+(?:[0-9]+[ -]+)*(?:{_WORD})){{2,}}\b", re.I)
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")
_DASH = re.compile("(?<=[0-9])[\u2010-\u2015\u2212](?=[0-9])")
#: Figures among which the letters O, l and I may stand for 0 and 1.
_MIXED = re.compile(r"(?<![A-Za-z0-9])[0-9OolI]{2,}+(?![A-Za-z0-9])")
_LETTERS_FOR_DIGITS = str.maketrans("OolI", "0011")
#: Signs in brackets or as character references.
_AT_SIGN = re.compile(r"[(\[{<] ?(?:[Aa][Tt]|@) ?[)\]}>]|&#(?:64|x40);|&commat;|%40")
_DOT_SIGN = re.compile(r"[(\[{<] ?(?:[Dd][Oo][Tt]|\.) ?[)\]}>]|&#(?:46|x2[Ee]);|&period;")
_NAME, _PART, _DOT = r"[A-Za-z0-9_%+-]+", r"[A-Za-z0-9-]+", r"(?: dot |\.)"
#: A written address: name at host dot end, of few parts each; a name starts where no other name character stands before.
_WRITTEN = re.compile(rf"(?<![A-Za-z0-9._%+-]){_NAME}(?:{_DOT}{_NAME}){{0,4}}(?: at |@){_PART}(?:{_DOT}{_PART}){{0,4}}? dot "
                      rf"(?:{TOP_LEVEL})\b", re.I)
_WRITTEN_SIGN = re.compile(" (at|dot) ", re.I)
_WRITTEN_NUMBER = re.compile(r"\b[0-9]+(?: dot [0-9]+){3}\b", re.I)
#: Characters that may have an ASCII variant or be invisible; most texts have none.
_UNUSUAL = re.compile("[^\x00-\x9f\xa1-\xac\xae-\xff]")

Edits = Iterator[tuple[int, int, str]]


@functools.cache
def _plain_characters() -> dict[int, str]:
    """Characters that are variants of ASCII ones: wide, small and mathematical forms, digits of all scripts, look-alikes."""
    table = {ord(c): " " for c in SPACES} | {code: chr(plain) for code, plain in LOOK_ALIKES.items()}
    for code in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            table[code] = str(digit)
        elif unicodedata.decomposition(chr(code)).startswith(("<wide>", "<small>", "<font>")):
            plain = unicodedata.normalize("NFKC", chr(code))
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table


def _replace(pattern: re.Pattern, new: str) -> Callable[[str], Edits]:
    return lambda text: ((*m.span(), new) for m in pattern.finditer(text))


def _sign(pattern: re.Pattern, new: str) -> Callable[[str], Edits]:
    """Replaces a sign together with a space on either side."""
    def edits(text: str) -> Edits:
        done = 0
        for m in pattern.finditer(text):
            start = m.start() - (m.start() > done and text[m.start() - 1] == " ")
            done = m.end() + (text[m.end():m.end() + 1] == " ")
            yield start, done, new
    return edits


def _written_signs(pattern: re.Pattern) -> Callable[[str], Edits]:
    def edits(text: str) -> Edits:
        if " dot " in text.lower():
            for address in pattern.finditer(text):
                for m in _WRITTEN_SIGN.finditer(text, *address.span()):
                    yield *m.span(), "@" if m[1].lower() == "at" else "."
    return edits


def _spelled_digits(text: str) -> Edits:
    spelled = bytes(map(_VALUES.__contains__, text.lower().replace("-", " ").split()))
    for run in _SPELLED_RUN.finditer(text) if b"\1\1\1" in spelled else ():
        for m in _SPELLED_WORD.finditer(text, *run.span()):
            yield *m.span(), _VALUES[m[0].lower().rstrip(" -")]


#: Each gives (start, end, new text) for what it rewrites, in order.
TRANSDUCERS = (_sign(_AT_SIGN, "@"), _sign(_DOT_SIGN, "."), _written_signs(_WRITTEN), _written_signs(_WRITTEN_NUMBER),
               _spelled_digits)
#: For texts with unusual characters only, before the others.
CHARACTER_TRANSDUCERS = (_replace(_INVISIBLE, ""), _replace(_DASH, "-"))


class Rewritten:
    """A text after edits, with the way back to the places before them."""

    def __init__(self, text: str, edits: Edits):
        pieces, at, length = [], 0, 0
        self.starts, self.ends, self.spans = [], [], []
        for start, end, new in edits:
            pieces += text[at:start], new
            length += start - at
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            self.spans.append((start, end))
            at = end
        self.text = "".join([*pieces, text[at:]]) if pieces else text

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span before the edits that ``start`` to ``end`` comes from."""
        return self._character(start)[0], self._character(end - 1)[1]

    def _character(self, at: int) -> tuple[int, int]:
        k = bisect.bisect_right(self.starts, at) - 1
        if k < 0:
            return at, at + 1
        if at < self.ends[k]:
            return self.spans[k]
        moved = self.spans[k][1] + at - self.ends[k]
        return moved, moved + 1


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) in ``text`` of identifiers that only show in the rewritten text."""
    unusual = _UNUSUAL.search(text)
    plain = text.translate(_plain_characters()) if unusual else text
    steps = []
    for transducer in (*CHARACTER_TRANSDUCERS, *TRANSDUCERS) if unusual else TRANSDUCERS:
        steps.append(Rewritten(plain, transducer(plain)))
        plain = steps[-1].text
    plain = _MIXED.sub(lambda m: m[0] if m[0].isalpha() else m[0].translate(_LETTERS_FOR_DIGITS), plain)
    found = []
    for kind, a, b in find_plain(plain) if plain != text else ():
        start, end = a, b
        for step in reversed(steps):
            start, end = step.source(start, end)
        if text[start:end] != plain[a:b]:
            found.append((kind, start, end))
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        for part in slices(batch, "text"):
            plain, fresh = [], []
            for text in part["text"].to_pylist():
                known = find_plain(text or "")
                plain.append(known)
                fresh.append([(k, a, b) for k, a, b in find_disguised(text or "")
                              if not any(k == kind and start <= a and b <= end for kind, start, end in known)])
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], pa.list_(span))
                       for found in (plain, fresh)]
            yield pa.record_batch({"doc_id": part["doc_id"], "plain": columns[0], "disguised": columns[1]})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, and the arrays plain and disguised of (kind, start, end).

    ``kind`` is a place in KINDS; start and end count characters from 0, the end
    not included.  Both arrays are ordered by kind and start.  A disguised span may
    hold a plain one of its kind, but none lies inside a plain one.  Null and
    empty texts have no spans; repeated rows each give their own.  Other
    columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = "array<struct<kind:int,start:int,end:int>>"
    return rows.mapInArrow(_find, f"doc_id long, plain {spans}, disguised {spans}")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of the plain spans and the list of all."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    counts = [F.size(F.filter("plain", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("plain", "disguised"))).alias("spans"))
