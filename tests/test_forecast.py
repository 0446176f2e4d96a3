"""The repayment forecast against what came in."""

from __future__ import annotations

import os

import pytest

from lendscope.plans.payback import run_repayment_forecast
from tests.oracle_util import duck

ACTUAL = """
SELECT CAST(timezone('UTC', r.created_at) AS DATE) AS day, sum(r.amount) AS amount, count(*) AS n
FROM (SELECT DISTINCT * FROM repayment_history WHERE history_type NOT IN (1, 4)) r
WHERE r.created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND r.created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND r.bill_sub_id IN (SELECT id FROM bill_sub WHERE created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00')
GROUP BY 1
"""


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_is_close_to_what_came_in(spark, data_root, size):
    folder = os.path.join(data_root, size)
    expected = {r.day: r.expected_amount for r in run_repayment_forecast(spark, folder).collect()}
    rows = duck(folder).execute(ACTUAL).fetchall()
    actual = {day: float(amount) for day, amount, _ in rows}
    payments, total = sum(n for *_, n in rows), sum(actual.values())
    assert len(expected) == 30 and min(expected.values()) >= 0
    assert payments >= 100
    assert abs(sum(expected.values()) - total) <= 0.2 * total
    if payments >= 1000:
        errors = sum(abs(expected[d] - actual.get(d, 0.0)) for d in expected)
        assert errors < sum(abs(total / 30 - actual.get(d, 0.0)) for d in expected)
