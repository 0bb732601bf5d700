"""Run one job from the command line and print or save its result.

    python -m showroom <job> <raw-feed-folder> [--out folder] [--show N]
"""

from __future__ import annotations

import argparse

from showroom.jobs import JOBS
from showroom.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="showroom", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the raw feed Parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(f"showroom {args.job}")
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
