"""Physical-plan checks: every job stays in the JVM, never pairs all rows,
and range filters reach the parquet scan."""

from __future__ import annotations

import importlib
import pkgutil
import re

import pytest

import lendscope.plans as plans

# Jobs whose run function writes stored tables or trains a model while building the result.
EAGER = {"run_overdue_risk_score", "run_shared_card_clusters", "run_daily_close", "run_bill_sub_quarantine",
         "run_profile_export", "run_search_export"}


def _runners():
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name in sorted(n for n in dir(mod) if n.startswith("run_") and n not in EAGER):
            yield f"{info.name}.{name}", getattr(mod, name)


RUNNERS = dict(_runners())


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_no_python_and_no_pairs(spark, sf, name):
    plan = plan_text(RUNNERS[name](spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_search_bounds_are_pushed(spark, sf):
    from lendscope.plans import messaging, search
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_text(search.run_search_count_by_day(spark, sf))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThanOrEqual(created_at" in plan
    assert "GreaterThan(status,60)" in plan
    plan = plan_text(messaging.run_message_page_info(spark, sf))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_scans_read_only_needed_columns(spark, sf):
    from lendscope.plans import dpd
    plan = plan_text(dpd.run_dpd_ratios(spark, sf))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "interest" not in schema and "late_fee" not in schema and "bill_id" not in schema


def test_current_state_is_hash_aggregated(spark, sf):
    from lendscope.plans import instalments
    plan = plan_text(instalments.run_amount_due(spark, sf))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_landed_lines_are_validated_in_one_scan(spark, sf):
    from lendscope.plans import landed
    from lendscope.sources.tables import Tables
    plan = plan_text(landed.landed_line_validation(Tables(spark, sf).landed_line))
    assert plan.count("/landed_line.parquet]") == 1


def test_conversion_deals_out_reached_accounts_once(spark, sf):
    from lendscope.plans import messaging
    plan = plan_text(messaging.run_campaign_conversion(spark, sf))
    keys = re.findall(r"hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan)
    assert keys and not [k for k in keys if "op_id" in k and "user_id" in k]
