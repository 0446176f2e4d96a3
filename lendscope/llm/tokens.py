"""Token ids of whole texts, with every distinct word encoded once.

Byte-level BPE never merges across the boundary before a space or line feed
that stands between two other characters.  Texts are therefore cut there with
Arrow, each distinct word is encoded once by the tokenizers library, and the
ids of a text are gathered from its words.  Texts with runs of white space or
with one of the tokenizer's added tokens, and tokenizers of another kind, are
encoded whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000
_WORDS_A_TEXT, _TEXTS_A_CALL = 64, 512


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``size`` bytes of text each (one row at least); a small rest joins the last."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(int(np.searchsorted(ends, before + size, side="right")), at + 1)
        if ends[-1] - before <= 3 * size // 2:
            end = batch.num_rows
        yield batch.slice(at, end - at)
        at = end
        # Arrow keeps freed memory for itself; executors need it for other workers and for Spark.
        pa.default_memory_pool().release_unused()


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    first = np.cumsum(counts) - counts
    places = np.repeat(starts - first, counts)
    places += np.arange(len(places))
    return places


class TextEncoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self._tokenizer.to_str())
        self._added = [t["content"] for t in spec.get("added_tokens") or []]
        splitter = spec.get("pre_tokenizer") or {}
        self._by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex")
                         and not splitter.get("add_prefix_space") and spec.get("normalizer") is None
                         and all(t.split() == [t] for t in self._added))
        self.vocabulary = self._tokenizer.get_vocab_size()
        # In a byte-level vocabulary one character stands for one byte.
        self._bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(self.vocabulary)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        parts, counts = [np.zeros(0, np.uint32)], []
        for at in range(0, len(texts), _TEXTS_A_CALL):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(texts[at:at + _TEXTS_A_CALL],
                                                                      add_special_tokens=False)]
            counts += map(len, found)
            parts.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        return np.concatenate(parts), np.array(counts, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode new words, each with the space or line feed before it."""
        words_before = pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise("", words, " "))
        plain = words_before.to_pylist()
        ids, _ = self._encode(["".join(plain[i:i + _WORDS_A_TEXT]) for i in range(0, len(plain), _WORDS_A_TEXT)])
        id_ends = np.cumsum(self._bytes[ids])
        word_ends = np.cumsum(pc.binary_length(words_before).to_numpy(zero_copy_only=False).astype(np.int64))
        ends = np.searchsorted(id_ends, word_ends) + 1
        starts = np.concatenate([[0], ends[:-1]])
        self._words = pa.concat_arrays([self._words, words])
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._counts = np.concatenate([self._counts, ends - starts])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if not self._by_word:
            ids, counts = self._encode(texts.to_pylist())
            return ids, np.cumsum(counts)
        by_word = texts
        for token in self._added:  # an empty text is encoded whole, below
            by_word = pc.if_else(pc.match_substring(texts, token), "", by_word)
        split = pc.split_pattern(pc.replace_substring(by_word, "\n", " \n"), " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        coded = split.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary

        # A boundary counts only between two characters that are no white space.
        plain = pc.if_else(pc.starts_with(words, "\n"), pc.utf8_slice_codeunits(words, 1), words)
        regular = pc.and_(pc.not_equal(plain, ""), pc.equal(pc.utf8_trim_whitespace(plain), plain))
        whole = np.zeros(0, np.int64)
        if not pc.all(regular).as_py():
            regular = regular.to_numpy(zero_copy_only=False)[codes]
            whole = np.flatnonzero(~np.logical_and.reduceat(regular, first))

        place = pc.index_in(words, value_set=self._words)
        new = place.is_null()
        if len(self._words) + pc.sum(new).as_py() > KNOWN_WORDS:
            self._forget()
            new = pa.array(np.ones(len(words), bool))
        place, new = pc.fill_null(place, 0).to_numpy(zero_copy_only=False), new.to_numpy(zero_copy_only=False)
        if new.any():
            place = np.where(new, len(self._words) + np.cumsum(new) - 1, place)
            self._learn(words.filter(pa.array(new)))
        starts, counts = self._starts[place][codes], self._counts[place][codes]

        # The first word of a text has no space before it; irregular texts are encoded as one word.
        lone = words.take(pa.array(codes[first])).to_pylist()
        for i in whole:
            lone[i] = texts[int(i)].as_py()
            counts[first[i]:first[i] + sizes[i]] = 0
        lone_ids, lone_counts = self._encode(lone)
        starts[first] = len(self._ids) + np.cumsum(lone_counts) - lone_counts
        counts[first] = lone_counts
        ids = np.concatenate([self._ids, lone_ids])[_ranges(starts, counts)]
        return ids, np.cumsum(np.add.reduceat(counts, first))

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with the end id after every text."""
        ids, ends = self.encode(texts)
        return np.insert(ids, ends, np.uint32(END_ID)), ends + np.arange(1, len(ends) + 1)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python process; its known words serve later tasks too."""
    return TextEncoder(path)
