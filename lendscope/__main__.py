"""Run one job from the command line.

    python -m lendscope list
    python -m lendscope run dpd_ratios /data/lending --show 20
    python -m lendscope run due_cohort /data/lending --param month=2024-05-01 --out /data/out/due_cohort

Results are written as parquet to ``--out`` (or shown with ``--show``).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import lendscope.plans as plans
import lendscope.streaming as streaming


def jobs() -> dict:
    """Every ``run_<name>`` function of the job modules, by name."""
    found = {}
    for pkg in (plans, streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for attr in dir(mod):
                if attr.startswith("run_") and callable(getattr(mod, attr)):
                    found[attr[4:]] = getattr(mod, attr)
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="lendscope")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    run.add_argument("--out", help="write the result as parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master when no session is running")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    from lendscope.session import build_session
    spark = build_session(args.master or "local[*]")
    params = dict(p.split("=", 1) for p in args.param)
    df = registry[args.job](spark, args.folder, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
