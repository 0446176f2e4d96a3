"""Every job that has a SQL restatement must return exactly what the SQL returns."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import lendscope.plans as plans
import lendscope.streaming as streaming
from lendscope.plans import oracle
from tests.oracle_util import assert_same, duck


def runner(name: str):
    for pkg in (plans, streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            fn = getattr(mod, f"run_{name}", None)
            if fn is not None:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("name, params", [
    ("message_search", {"start": "2023-12-01", "end": "2024-01-01", "text": "Jatuh TEMPO"}),
    ("carrier_daily_counts", {"start": "2023-12-01", "end": "2024-01-01"}),
])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_sql_in_a_month_with_rows(spark, request, name, params, folder):
    # The small tables have nothing in the month that these jobs take by default.
    path = request.getfixturevalue(folder)
    sql = oracle.load(name).replace("2024-06-01", "2023-12-01").replace("2024-07-01", "2024-01-01")
    df = runner(name)(spark, path, **params)
    assert not df.isEmpty()
    assert_same(df, duck(path), sql)
