"""SQL restatements of the jobs, used to check them independently.

Each ``<query>.sql`` file beside the job modules states, in DuckDB SQL over
the raw tables (registered as views under their own names), what one job
returns.  They are written from the job definitions, not from the Spark
plans, so a disagreement points at a bug on one side.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


SQL = {name: load(name) for name in names()}
