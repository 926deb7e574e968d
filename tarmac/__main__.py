"""Run one job from the command line.

    python -m tarmac list
    python -m tarmac <job> <tables_dir> [--out PATH] [--show N]

Jobs are the functions of ``(spark, tables_dir)`` in ``tarmac.plans``.  With
``--out`` the result is written as Parquet; otherwise ``--show`` rows are
printed (20 by default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.plans import analytics, core, feeds, flow, recovery


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in (core, feeds, analytics, flow, recovery):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not p.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("give a job from 'list' and a tables folder")
    from tarmac.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
