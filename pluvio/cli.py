"""Command line: run a named analysis over a collection and store its result.

    spark-submit -m pluvio run climate_report_job --root /data/rain --out /data/results/report
    python -m pluvio list
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pluvio.plans import collection, daily, extremes, reports, scaling, spatial, streaming, thresholds, trends
from pluvio.session import path_exists


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named analysis, keyed by name, each taking ``(spark, root)``."""
    table: dict[str, Callable[[SparkSession, str], DataFrame]] = {"decode_observations": collection.decoded_observations,
                                                                  "write_results": reports.write_result_tables,
                                                                  "reverse_geocode": spatial.labelled_cells}
    for module in (collection, daily, extremes, reports, scaling, spatial, streaming, thresholds, trends):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "root")):
                table.setdefault(name, fn)
    table.pop("decoded_observations", None)
    table.pop("write_result_tables", None)
    table.pop("labelled_cells", None)
    return dict(sorted(table.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pluvio", description="Gridded rainfall analyses on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis and store its result")
    run.add_argument("analysis")
    run.add_argument("--root", required=True, help="folder with grid_files.parquet, grid_values.parquet, ...")
    run.add_argument("--out", required=True, help="new folder for the result table")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    table = analyses()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.analysis not in table:
        parser.error(f"unknown analysis {args.analysis!r}; see 'pluvio list'")
    spark = SparkSession.builder.appName(f"pluvio-{args.analysis}").getOrCreate()
    if path_exists(spark, args.out):
        parser.error(f"{args.out} exists already; nothing is overwritten")
    result = table[args.analysis](spark, args.root)
    result.write.format(args.format).save(args.out)
    print(f"{args.analysis}: {spark.read.format(args.format).load(args.out).count()} rows -> {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
