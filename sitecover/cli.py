"""Command line: ``python -m sitecover.cli <command> ...``.

Commands
--------
build     raw log (tab-separated files, or a Parquet table of text columns; quoted-tsv
          for files whose values may hold tabs and line breaks in quotes)
          -> build folder (staged, deduplicated, quarantine, sites,
          rolling_frequency)
refresh   add a log release to a build folder, recomputing affected sites only
answers   bring the stored answers to a Parquet table of trip requests up to date with
          the build folder, after a build or a release -> changed answers
optimize  answer a Parquet table of trip requests (+ seen lists) from a build
          folder -> trip_sites, trip_targets, trip_combined, trip_summary
areas     counties and states of a build folder, with their sites -> table
seen      personal export CSV files (one per user) -> seen-list table
"""

from __future__ import annotations

import argparse
import json

from sitecover.operators import personal
from sitecover.plans import answers
from sitecover.plans.releases import refresh_frequency_table
from sitecover.plans.tables import read_filter_options, run_frequency_build, run_trip_optimize
from sitecover.session import make_session
from sitecover.sources.files import read_observation_log, read_personal_exports, write_table


def _read_log(spark, path: str, fmt: str):
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_observation_log(spark, path, quoted=fmt == "quoted-tsv")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sitecover")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("log")
    b.add_argument("folder")
    b.add_argument("--format", choices=["tsv", "quoted-tsv", "parquet"], default="tsv")
    b.add_argument("--edge", choices=["year_end", "circular"], default="year_end")
    r = sub.add_parser("refresh")
    r.add_argument("log")
    r.add_argument("folder")
    r.add_argument("release_id")
    r.add_argument("--format", choices=["tsv", "quoted-tsv", "parquet"], default="tsv")
    o = sub.add_parser("optimize")
    o.add_argument("folder")
    o.add_argument("requests")
    o.add_argument("seen")
    o.add_argument("out")
    u = sub.add_parser("answers")
    u.add_argument("folder")
    u.add_argument("requests")
    u.add_argument("seen")
    u.add_argument("answers")
    u.add_argument("release_id")
    a = sub.add_parser("areas")
    a.add_argument("folder")
    a.add_argument("out")
    s = sub.add_parser("seen")
    s.add_argument("exports")
    s.add_argument("out")
    args = parser.parse_args(argv)

    spark = make_session("sitecover-" + args.command, master=args.master)
    if args.command == "build":
        result = run_frequency_build(spark, _read_log(spark, args.log, args.format), args.folder,
                                     edge=args.edge)
        print(json.dumps({"rows_read": result.rows_read, "quarantined": result.quarantined}))
    elif args.command == "refresh":
        done = refresh_frequency_table(spark, args.folder, _read_log(spark, args.log, args.format),
                                       args.release_id)
        print(json.dumps({"applied": done}))
    elif args.command == "optimize":
        run_trip_optimize(spark, args.folder, spark.read.parquet(args.requests),
                          spark.read.parquet(args.seen), args.out)
    elif args.command == "answers":
        answered = answers.update_answers(spark, args.folder, args.answers, spark.read.parquet(args.requests),
                                          spark.read.parquet(args.seen), args.release_id)
        changed = answers.changed_answers(spark, args.answers, args.release_id).count()
        print(json.dumps({"answered": answered, "changed": changed}))
    elif args.command == "areas":
        write_table(read_filter_options(spark, args.folder), args.out)
    elif args.command == "seen":
        staged = personal.stage_personal(read_personal_exports(spark, args.exports))
        write_table(personal.seen_list_build(staged), args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
