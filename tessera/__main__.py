"""Command line: run one job over a folder of tables.

    python -m tessera list
    python -m tessera run customer_spend /data/shop --show 20
    python -m tessera run validate_database /data/shop --out /data/reports/validation

``--out`` writes the job's result as Parquet; otherwise up to ``--show`` rows
are printed.  The session is built with the recommended settings; on a
cluster, launch through spark-submit so the master and resources come from
there.
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import (
    brand_jobs,
    change_jobs,
    customer_jobs,
    derived_jobs,
    integrity_jobs,
    load_jobs,
    normalize_jobs,
    rebuild_jobs,
    reseed_jobs,
    service_jobs,
    shop_reports,
    shortage_jobs,
    ticketing_reports,
)
from tessera.session import build_session
from tessera.sources import write_table
from tessera.streaming import sales


def _jobs() -> dict:
    modules = (shop_reports, ticketing_reports, derived_jobs, integrity_jobs, change_jobs,
               load_jobs, normalize_jobs, reseed_jobs, service_jobs, customer_jobs, shortage_jobs, brand_jobs,
               rebuild_jobs, sales)
    found = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and fn.__module__ == module.__name__
                    and code.co_varnames[:2] == ("spark", "data_dir")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2
                    and fn.__annotations__.get("return") == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", default=None, help="master URL when not using spark-submit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
