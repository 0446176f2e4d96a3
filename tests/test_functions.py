"""Column functions on hand-made rows, including odd values."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from lendscope.functions.columns import (
    due_day, id_time, mask, normalise_phone, percent_1dp, permille, ratio_half_up, split_first_field, strip_bom,
    trunc_scaled, unquote,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_phone_formats_normalise_alike(spark):
    # made-up numbers for the test
    forms = ["6281234567890", "081234567890", "+62 812-3456-7890", "62 0812 3456 7890", "81234567890",
             "+86 81234567890"]
    got = {r[0] for r in one_col(spark, forms).select(normalise_phone("v")).collect()}
    assert got == {"6281234567890"}


def test_phone_without_digits_is_null(spark):
    rows = one_col(spark, ["", "n/a", "+86", None]).select(normalise_phone("v")).collect()
    assert [r[0] for r in rows] == [None, None, None, None]


def test_phone_prefix_rules(spark):
    rows = one_col(spark, ["0", "62", "6262812", "00812"]).select(normalise_phone("v")).collect()
    assert [r[0] for r in rows] == ["62", "62", "62812", "62812"]


def test_mask_keeps_length_and_edges(spark):
    df = one_col(spark, ["081234567890", "abc", "", "ab😀cdefg", None])
    rows = df.select("v", mask("v", 4, -3).alias("m"), mask("v", 0, -4).alias("c")).collect()
    assert rows[0]["m"] == "0812*****890"
    assert rows[0]["c"] == "********7890"
    assert rows[1]["m"] == "abc" and rows[1]["c"] == "abc"
    assert rows[2]["m"] == ""
    assert rows[3]["m"] == "ab😀c*efg" and len(rows[3]["m"]) == len(rows[3]["v"])
    assert rows[4]["m"] is None


def test_csv_split_respects_quotes(spark):
    lines = ['62812,"Halo, Budi"', '"62,812",x', 'no separator here', '62812,', '"a""b",c', '"unclosed,x']
    df = one_col(spark, lines)
    has, first, rest = split_first_field(F.col("v"))
    rows = df.select(has.alias("h"), unquote(first).alias("p"), unquote(rest).alias("c")).collect()
    assert [tuple(r) for r in rows] == [
        (True, "62812", "Halo, Budi"), (True, "62,812", "x"), (False, "no separator here", None),
        (True, "62812", ""), (True, 'a"b', "c"), (False, '"unclosed,x', None)]


def test_strip_bom(spark):
    assert one_col(spark, ["﻿phone,content"]).select(strip_bom("v")).first()[0] == "phone,content"


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (5, 4000), (7, 2)], "a long, b long")
    rows = df.select(permille("a", "b").alias("p"), percent_1dp("a", "b").alias("q")).collect()
    assert [r.p for r in rows] == [125, 333, 667, 0, 1, 3500]
    assert [r.q for r in rows] == [decimal.Decimal(x) for x in ("12.5", "33.3", "66.7", "0.0", "0.1", "350.0")]


def test_ratio_half_up_negative_and_three_places(spark):
    df = spark.createDataFrame([(-1, 8), (1, 8), (2, 3)], "a long, b long")
    rows = df.select(ratio_half_up("a", "b", 1, 3).alias("r")).collect()
    assert [r.r for r in rows] == [decimal.Decimal("-0.125"), decimal.Decimal("0.125"), decimal.Decimal("0.667")]


def test_trunc_scaled_goes_toward_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("27999.99"),), (decimal.Decimal("28000.00"),),
                                (decimal.Decimal("-27999.99"),)], "v decimal(18,2)")
    assert [r[0] for r in df.select(trunc_scaled("v")).collect()] == [1, 2, -1]


def test_due_day_cutoff(spark):
    df = spark.createDataFrame([("2024-06-01 22:00:00",), ("2024-06-01 22:00:01",), ("2024-06-01 00:00:00",)],
                               "t string").select(F.col("t").cast("timestamp").alias("t"))
    got = [str(r[0]) for r in df.select(due_day("t")).collect()]
    assert got == ["2024-06-01", "2024-06-02", "2024-06-01"]


def test_id_time_decodes_epoch(spark):
    ms = 1_700_000_000_000
    ident = (ms - 1142974214000) << 22
    row = spark.createDataFrame([(ident,)], "id long").select(F.unix_millis(id_time("id"))).first()
    assert row[0] == ms


def _phone_rule(s):
    """The normalising rule step by step, for comparison."""
    if s is None:
        return None
    digits = "".join(ch for ch in s.replace("+86", "") if ch.isdigit() and ch.isascii())
    if not digits:
        return None
    body = digits[2:] if digits.startswith("62") else digits
    body = body.lstrip("0")
    return body if body.startswith("62") else "62" + body


def test_phone_expression_matches_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.text(alphabet="+86204- ()x", max_size=16), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(normalise_phone("v")).collect()]
        assert got == [_phone_rule(v) for v in values]

    check()


def _mask_rule(s, a, b):
    n = len(s)
    lo = min(max(a + n if a < 0 else a, 0), n)
    hi = min(max(b + n if b < 0 else b, 0), n)
    return s if hi <= lo else s[:lo] + "*" * (hi - lo) + s[hi:]


def test_mask_matches_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.text(alphabet="ab1😀é ", max_size=12), min_size=1, max_size=30))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [tuple(r) for r in df.select(mask("v", 4, -3), mask("v", 0, -4)).collect()]
        assert got == [(_mask_rule(v, 4, -3), _mask_rule(v, 0, -4)) for v in values]

    check()


def test_ratio_matches_decimal_half_up(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=50)

    @settings(max_examples=10, deadline=None)
    @given(pairs)
    def check(values):
        df = spark.createDataFrame(values, "a long, b long")
        got = [r[0] for r in df.select(ratio_half_up("a", "b", 100, 1)).collect()]
        want = [decimal.Decimal(0).quantize(decimal.Decimal("0.1")) if b == 0 else
                (decimal.Decimal(100 * a) / decimal.Decimal(b)).quantize(
                    decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP)
                for a, b in values]
        assert got == want

    check()
