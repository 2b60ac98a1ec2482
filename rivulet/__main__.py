"""Run one ready-made job over a folder of tables.

    python -m rivulet JOB --tables DIR [--out PATH] [--master local[8]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``python -m rivulet --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from rivulet.plans.catalog import JOBS
from rivulet.session import get_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("--tables", help="folder holding the Parquet tables")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--master", default=None)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if a.job not in JOBS or not a.tables:
        p.error(f"unknown job {a.job!r} or missing --tables")
    spark = get_session(f"rivulet-{a.job}", master=a.master)
    df = JOBS[a.job](spark, a.tables)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
