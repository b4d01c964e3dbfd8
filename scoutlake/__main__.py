"""Command line: ``python -m scoutlake <command> --data DIR [--out PATH]``.

Commands:
  warehouse         build the selected star-schema tables under --out
  typed-sources     write typed Parquet copies of the raw sources under --out
  missing-report    write the stat tables' missing-value report as CSV to --out
  column-catalog    write the sorted column catalog as text to --out
  stream-valuations run the big-league valuation stream from --stream into --out
  show JOB          print the first rows of any job (e.g. league_bias)
"""

from __future__ import annotations

import argparse

from scoutlake.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="scoutlake")
    parser.add_argument("command")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", required=True, help="folder of <table>.parquet sources")
    parser.add_argument("--out")
    parser.add_argument("--stream", help="folder where valuation files arrive")
    parser.add_argument("--checkpoint", help="streaming checkpoint folder")
    parser.add_argument("--every", help="processing-time trigger, e.g. '1 minute'")
    parser.add_argument("--cohort", type=int, default=8000)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "warehouse":
        from scoutlake.plans.warehouse import build_warehouse
        build_warehouse(spark, args.data, args.out, args.cohort).show(truncate=False)
    elif args.command == "typed-sources":
        from scoutlake.plans.profiling import write_typed_sources
        report, absent = write_typed_sources(spark, args.data, args.out)
        report.show(truncate=False)
        if absent:
            print("absent stat tables:", ", ".join(absent))
    elif args.command == "missing-report":
        from scoutlake.plans.profiling import write_missing_value_report
        write_missing_value_report(spark, args.data, args.out)
    elif args.command == "column-catalog":
        from scoutlake.plans.profiling import write_column_catalog
        write_column_catalog(spark, args.data, args.out)
    elif args.command == "stream-valuations":
        from scoutlake.streaming.valuations import run_big_league_stream
        run_big_league_stream(spark, args.data, args.stream or args.data, args.out,
                              args.checkpoint, every=args.every)
        if args.every:
            spark.streams.awaitAnyTermination()
    elif args.command == "show":
        from scoutlake.plans import (analysis, cleaning, clubs, cohort, conform, profiling,
                                     valuations)
        for module in (analysis, cleaning, clubs, cohort, conform, profiling, valuations):
            job = getattr(module, args.job, None)
            if callable(job):
                job(spark, args.data).show(20, truncate=False)
                break
        else:
            raise SystemExit(f"unknown job {args.job}")
    else:
        raise SystemExit(parser.format_help())


if __name__ == "__main__":
    main()
