"""Collocations against a count of all phrases, on texts made up for these tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendscope.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = []
    for lang, c in counts.items():
        n, frequent = totals[lang], {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, n, -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def found(spark, docs, least, longest=5, top=2000):
    table = spark.createDataFrame([(t, lang, "x") for t, lang in docs], "text string, lang string, phrase string")
    return sorted(map(tuple, collocations.collocations(table, least, longest, top).collect()))


def texts(seed, count):
    rng = np.random.default_rng(seed)
    words = ["New", "york", "Été", "the", "of", "a b", "City", "x\U0001F600"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]
    return ["".join(words[int(8 * w ** 2)] + gaps[g] for w, g in zip(rng.random(80), rng.integers(0, 9, 80))) for _ in range(count)]


def test_equals_a_count_of_all_phrases(spark):
    docs = [(t, [None, "en", "und", "fr"][k % 4]) for k, t in enumerate(texts(1, 80))]
    docs += [(None, "en"), ("", None), (" \t", "fr"), ("Solo", "xx"), ("one two three four five six", "yy")] * 6
    docs += [("New York " * 3000, "en")] * 2
    assert found(spark, docs, 5) == plain(docs, 5, 5, 2000)
    assert found(spark, docs, 3, longest=3, top=4) == plain(docs, 3, 3, 4)
    assert found(spark, [], 5) == []


def test_texts_are_split_in_parts_between_words(monkeypatch):
    text = " ".join(texts(2, 5)).encode()
    whole = [w for part in collocations.split_words(text) for w in part]
    monkeypatch.setattr(collocations, "PART", 7)
    assert [w for part in collocations.split_words(text) for w in part] == whole


@pytest.mark.parametrize("cells_a_pair", [1, 10 ** 9])
def test_dense_and_sparse_tiles_count_alike(monkeypatch, cells_a_pair):
    monkeypatch.setattr(collocations, "CELLS_A_PAIR", cells_a_pair)
    rng = np.random.default_rng(3)
    ids = np.sort(rng.integers(-1 << 62, 1 << 62, 1500))
    units = collocations.Units(ids[:1000], rng.permutation(1000), np.zeros(1, np.uint64))
    left, right = ids[(1500 * rng.random((2, 50_000)) ** 3).astype(int)]
    got = {(a, b): n for a, b, n in zip(*(c.tolist() for c in collocations.count_pairs(left, right, units)))}
    assert got == Counter(zip(left.tolist(), right.tolist()))


def test_pairs_of_ranked_units_travel_as_one_number():
    ids = np.array([-9, -4, 3, 8])
    units = collocations.Units(ids, np.array([2, 0, 3, 1]), np.zeros(1, np.uint64))
    left, right = np.array([-4, 8, 3, 5, 5]), np.array([-9, 8, 6, -4, 7])
    a, b = units.numbered(left, right)
    assert a.tolist() == [2, collocations.RANKED + 1, 3, 5, 5] and b.tolist() == [0, 0, 6, -4, 7]
    assert [side.tolist() for side in units.named(a, b)] == [left.tolist(), right.tolist()]


@pytest.mark.parametrize("ranked", [1, 4])
def test_units_without_a_rank_count_too(spark, monkeypatch, ranked):
    monkeypatch.setattr(collocations, "RANKED", ranked)
    docs = [(t, [None, "en"][k % 2]) for k, t in enumerate(texts(4, 40))] + [(None, "en"), ("", None)]
    assert found(spark, docs, 5) == plain(docs, 5, 5, 2000)
