"""Run one named query over a folder of tables.

    python -m teranga QUERY TABLES_DIR [--out PATH] [--show N] [--master local[8]]

With ``--out`` the result is written as Parquet; otherwise the first rows are
shown.  ``python -m teranga --list`` prints the query names.
"""

from __future__ import annotations

import argparse

from teranga.plans.registry import named_queries
from teranga.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="teranga", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = named_queries()
    if args.list or not args.query:
        print("\n".join(registry))
        return
    spark = build_session(args.master)
    result = registry[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
