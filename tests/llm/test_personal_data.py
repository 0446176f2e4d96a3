"""Personal data in texts.  All names, addresses and numbers here are made up for the tests."""

import re
import time

import pytest

from lendscope.llm.personal_data import KINDS, find_disguised, find_personal_data, find_plain, passes_luhn

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

TEXTS = [
    "é\U0001F600 ana.b+c@mail-1.example.com, a@b.c@d.e @x.y a@@b.c", "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 0010.1.1.00255",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 378282246310005", "+49 (30) 123456-7. +1 2 +123456789012345678",
    "1.2.3 +1.2.3.4.5.6.7.8.9", None, "", "no data at all",
]


def plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    13 <= len(digits) <= 19 and passes_luhn(digits), 9 <= len(digits) <= 15)[kind]
            if good:
                found.append((kind, *m.span()))
    return found


def test_plain_identifiers_follow_their_patterns(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS + TEXTS[:1])], "doc_id long, text string, start int")
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.plain] for r in rows] == [plain(t) for t in TEXTS + TEXTS[:1]]
    assert sum(len(r.plain) for r in rows) > 10
    assert find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, kind, hidden", [
    ("mail john dot doe at example dot com!", "email", "john dot doe at example dot com"),
    ("é john (at) example [dot] com", "email", "john (at) example [dot] com"),
    ("jоhn@еxample.org", "email", "jоhn@еxample.org"),
    ("write to ｊｏｅ＠example.com", "email", "ｊｏｅ＠example.com"),
    ("a​b@c​.de", "email", "a​b@c​.de"),
    ("joe&#64;example&#46;com", "email", "joe&#64;example&#46;com"),
    ("host 192 dot 168 dot 1 dot 7 is up", "ip", "192 dot 168 dot 1 dot 7"),
    ("at 192[.]168[.]1[.]7", "ip", "192[.]168[.]1[.]7"),
    ("four one one one 1111 one one one one 1111", "card", "four one one one 1111 one one one one 1111"),
    ("no 4111–1111–1111–1111", "card", "4111–1111–1111–1111"),
    ("call plus four nine three zero one two three four five six", "phone", "plus four nine three zero one two three four five six"),
    ("tel +49 3O l234567", "phone", "+49 3O l234567"),
])
def test_disguised_identifiers_are_found_where_they_stand(text, kind, hidden):
    assert [(KINDS[k], text[a:b]) for k, a, b in find_disguised(text)] == [(kind, hidden)]


@pytest.mark.parametrize("text", [
    "look at the dot on the map", "meet me at example.com", "one two three, four", "un deux trois mille", "lol 10l of oil",
    "4111 1111 1111 1111 and joe@example.com", "(at) noon", "1990–1995",
])
def test_ordinary_text_has_no_disguise(text):
    assert find_disguised(text) == []


@pytest.mark.parametrize("part", ["a", "1", "a dot ", "one ", "one 1 ", "+1 ", "@", "1.", "éO1", "a@b.", "a at ", " ", "(", "[.]"])
def test_time_grows_with_the_text(part):
    text = part * (600_000 // len(part))
    start = time.perf_counter()
    find_plain(text)
    find_disguised(text)
    assert time.perf_counter() - start < 20
