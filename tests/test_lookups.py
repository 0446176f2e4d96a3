"""Lookups by key, delivery pages and the clean login log."""

from __future__ import annotations

import ipaddress

import pytest
from lendscope.operators.stores import read_stored
from lendscope.plans import funnel, landed, logins
from lendscope.session import store_dir
from lendscope.sources.tables import Tables


def version(ip: str | None) -> int | None:
    try:
        return None if ip is None or "%" in ip else ipaddress.ip_address(ip).version
    except ValueError:
        return None


def test_ip_version_agrees_with_the_standard_library(spark):
    # Addresses made up for the test.
    ips = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", " 1.2.3.4", "", None,
           "1.2.3.4:80", "unknown", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7::",
           "1:2:3:4:5:6:7:8::", "::2:3:4:5:6:7:8", "1::2::3", ":::", ":1", "1:", "12345::", "ABcd::eF", "g::", "::1.2.3.4",
           "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "::1.2.3.256", "1.2.3.4::", "fe80::1%eth0", "١.2.3.4"]
    rows = spark.createDataFrame([(i,) for i in ips], "ip string").select("ip", logins.ip_version("ip")).collect()
    assert {r[0]: r[1] for r in rows} == {i: version(i) for i in ips}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_every_login_is_clean_or_quarantined_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    for _ in range(2):  # a second run adds nothing
        clean = {r.id: r for r in logins.run_login_log_clean(spark, path).collect()}
        bad = [r.id for r in read_stored(spark, store_dir(spark, path, "login_quarantine")).collect()]
        want = {r.id: version(r.ip) for r in Tables(spark, path).login_log.select("id", "ip").collect()}
        assert {i: r.ip_version for i, r in clean.items()} == {i: v for i, v in want.items() if v}
        assert sorted(bad, key=str) == sorted((i for i, v in want.items() if not v), key=str)


def test_one_delivery_page_is_that_page_of_the_full_result(spark, sf):
    everything = landed.run_delivery_detail(spark, sf).collect()
    last = max(everything, key=lambda r: r.page)
    page = landed.run_delivery_detail(spark, sf, last.account, last.day.isoformat(), last.page).collect()
    assert sorted(map(repr, page)) == sorted(
        repr(r) for r in everything if (r.account, r.day, r.page) == (last.account, last.day, last.page))


def test_funnel_of_all_apps_is_the_sum_of_the_apps(spark, sf):
    total, *apps = ([r[1:5] for r in funnel.run_funnel_all_apps(spark, sf, app=a).collect()] for a in ("all", *funnel.APPS))
    assert total == [tuple(map(sum, zip(*rows))) for rows in zip(*apps)]


def test_snapshot_changes_with_repeated_rows(spark):
    from lendscope.operators.core import snapshot_changes
    before = [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "n")]
    after = [(1, "a"), (2, "c"), (3, None), (5, "e"), (5, "e"), (None, "m")]
    schema = "k int, v string"
    found = snapshot_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["k"]).collect()
    assert sorted((r.k or 0, r.change, r.old and r.old.v, r.new and r.new.v) for r in found) == [
        (0, "changed", "n", "m"), (1, "deleted", "a", None), (2, "changed", "b", "c"), (4, "deleted", "d", None),
        (5, "inserted", None, "e"), (5, "inserted", None, "e")]
