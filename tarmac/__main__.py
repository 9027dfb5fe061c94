"""Run one job over a data folder and write or show its result.

    python -m tarmac <job> <data_dir> [--out PATH] [--origin CODE] [--show N]

``<job>`` is a job name such as ``origin_delay_stats`` or ``airport_delay_map``
(``python -m tarmac --list`` prints them). With ``--out`` the result is written
as Parquet; otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.plans import analysis, geography, ingest, model, records
from tarmac.session import build_session

MODULES = (analysis, geography, ingest, model, records)


def jobs() -> dict:
    """Every public job ``f(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--origin", help="airport code for single-airport jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    fn = available[args.job]
    kwargs = {}
    if args.origin and "origin" in inspect.signature(fn).parameters:
        kwargs["origin"] = args.origin
    spark = build_session(args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
