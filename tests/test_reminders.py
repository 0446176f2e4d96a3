"""Reminders are written as a recipients file that reads back unchanged."""

from __future__ import annotations

from lendscope.plans.landed import inbound_replies
from lendscope.plans.reminders import reminder_recipients, write_recipients
from lendscope.sources.tables import Tables


def test_recipients_file_holds_every_reminder_once(spark, sf, scratch):
    t = Tables(spark, sf)
    reminders = reminder_recipients(t.bill_sub, t.user_account, inbound_replies(t.landed_line))
    written = write_recipients(reminders, f"{scratch}/recipients").select("phone", "content").collect()
    read = spark.read.option("header", True).csv(f"{scratch}/recipients")
    assert read.columns == ["phone", "content"]
    assert written and sorted(map(tuple, read.collect())) == sorted(map(tuple, written))
    assert len({r.phone for r in written}) == len(written)
    assert all(1 <= len(r.content) <= 512 for r in written)
