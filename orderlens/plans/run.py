"""Run one named analysis over a folder of order tables and write its result.

    python -m orderlens.plans.run product_sales_report --tables /data/tables --out /out/report \\
        [--format parquet] [--single-file] [--local-mode]

``--list`` prints the available analyses.  Batch analyses come from
:mod:`orderlens.plans.queries`, streaming ones from
:mod:`orderlens.plans.stream_queries`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import queries, stream_queries
from orderlens.sources.json_lines import write_table


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Analysis name -> function of (spark, tables folder)."""
    found = {}
    for module in (queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens-run", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("--tables", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="where to write the result (overwritten)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--local-mode", action="store_true")
    parser.add_argument("--list", action="store_true", help="print the analyses and exit")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    known = analyses()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if args.analysis not in known or not args.tables or not args.out:
        parser.error("give a known analysis (see --list), --tables and --out")
    builder = SparkSession.builder.appName(f"orderlens-{args.analysis}")
    if args.local_mode:
        builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    write_table(known[args.analysis](spark, args.tables), args.out, args.format, args.single_file)
    return 0


if __name__ == "__main__":
    sys.exit(main())
