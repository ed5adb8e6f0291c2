"""Command line: run one named query over a table folder.

    python -m plantcast QUERY TABLE_DIR [--between FIRST LAST] [--out PATH] [--show N] [--master URL]

``--between`` limits a query on readings to the days from FIRST to LAST (YYYY-MM-DD).
Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``python -m plantcast --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from plantcast.plans import queries as Q
from plantcast.session import build_session


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(Q).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == Q.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and fn.__annotations__.get("return", "DataFrame") == "DataFrame"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plantcast", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("table_dir", nargs="?")
    parser.add_argument("--between", nargs=2, metavar=("FIRST", "LAST"), help="first and last day of the readings")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="print the query names")
    args = parser.parse_args(argv)
    names = query_names()
    if args.list or not args.query:
        print("\n".join(names))
        return 0
    if args.query not in names or not args.table_dir:
        parser.error(f"unknown query {args.query!r} or missing table folder; see --list")
    query = getattr(Q, args.query)
    if args.between and "between" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} takes no --between")
    spark = build_session(args.master)
    result = query(spark, args.table_dir, **({"between": tuple(args.between)} if args.between else {}))
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
