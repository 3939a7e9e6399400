"""Command line: run a job over a folder of tables or delivered CSV files.

Examples::

    python -m seriesrank query daily_top_ten --tables /data/tables --out /data/out/top_ten
    python -m seriesrank csv --input /data/deliveries --keys 10 --summary /data/out/summary --out /data/out/top_ten

``query`` runs any job of ``seriesrank.plans`` by name over a folder holding
``<name>.parquet`` tables and writes the result as parquet (or shows the first
rows with ``--show``). ``csv`` runs the whole job from delivered CSV files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from seriesrank.plans import case_reports, csv_job, shared_tables

JOBS = {
    name: getattr(module, name)
    for module in (case_reports, shared_tables)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"raw_lines", "clean", "watched_keys", "nation_reports", "user_reports"}
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seriesrank", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one job over a folder of parquet tables")
    q.add_argument("job", choices=sorted(JOBS))
    q.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    q.add_argument("--out", help="write the result here as parquet")
    q.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    c = sub.add_parser("csv", help="delivered CSV files to daily rankings and a JSON summary")
    c.add_argument("--input", required=True, help="folder of delivered CSV files")
    c.add_argument("--keys", type=int, help="keep only this many territories, smallest names first")
    c.add_argument("--multiline", action="store_true", help="read line breaks inside quoted fields (one task per file)")
    c.add_argument("--summary", required=True, help="folder for the JSON run summary (overwritten)")
    c.add_argument("--out", required=True, help="folder for the rankings as parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("seriesrank").getOrCreate()
    if args.command == "query":
        result = JOBS[args.job](spark, args.tables)
        if args.show:
            result.show(args.show, truncate=False)
        elif args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            parser.error("give --out or --show")
    else:
        rankings = csv_job.run_csv_job(spark, args.input, args.keys, args.summary, multiline=args.multiline)
        rankings.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
