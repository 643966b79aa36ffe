"""Command line: run one load of a feed.

    python -m feedlake --store-root s3a://landing --root vulnerabilities --period 2024/11/23 \
        --file-type json --table intel.vulnerabilities --location s3a://warehouse/intel/vulnerabilities \
        --rule vulnerability

Prints what the load did as one JSON line. Arguments are checked before any
file is listed; a period with no files reports ``skipped`` and exits 0.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import json
import sys

from feedlake.ingest import FeedSpec, argument_problem, ingest
from feedlake.operators.rules import FEED_RULES


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="feedlake", description="Load a feed's files for one period into a table.")
    p.add_argument("--store-root", required=True, help="URI of the landing store")
    p.add_argument("--root", required=True, help="feed folder under the store root")
    p.add_argument("--period", required=True, help="yyyy[/mm[/dd[/hh]]], or the catch-up start yyyy/mm/dd[/hh]")
    p.add_argument("--catchup", action="store_true", help="load every date folder at or after the period")
    p.add_argument("--file-type", action="append", required=True, help="suffix to read, repeatable (json, json.gz, csv, xml, ...)")
    p.add_argument("--table", required=True, help="table name")
    p.add_argument("--location", required=True, help="table location URI")
    p.add_argument("--stamp-column", default="timeperiod_loaded_by")
    p.add_argument("--stamp-grain", default="day", help="day or hour")
    p.add_argument("--mode", default="append", help="append or overwrite")
    p.add_argument("--row-tag", help="XML row tag")
    p.add_argument("--repeated", action="append", default=[], help="XML child element always read as an array, repeatable")
    p.add_argument("--multiline", action="store_true", help="one JSON document per file")
    p.add_argument("--rule", choices=sorted(FEED_RULES), help="feed rule to apply")
    p.add_argument("--schema", help="declared record schema as DDL, for any format (skips schema inference)")
    p.add_argument("--types", help="declared types of some columns as DDL, where a batch has them")
    p.add_argument("--load-time", help="ISO time of the load (default: now, UTC)")
    p.add_argument("--register", action="store_true", help="expose the table in the session catalog")
    p.add_argument("--max-files-per-load", type=int, help="load a large selection as consecutive loads of whole folders")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    problem = argument_problem(tuple(args.file_type), args.row_tag, args.stamp_grain, args.mode, args.period, args.catchup)
    if problem:
        print(json.dumps({"status": "refused", "reason": problem}))
        return 2
    from feedlake.session import build_session

    spark = build_session(f"feedlake load {args.table}")
    spec = FeedSpec(
        root=args.root,
        file_types=tuple(args.file_type),
        table=args.table,
        location=args.location,
        stamp_column=args.stamp_column,
        stamp_grain=args.stamp_grain,
        mode=args.mode,
        row_tag=args.row_tag,
        multiline=args.multiline,
        rule=args.rule,
        schema=args.schema,
        types=args.types,
        repeated=tuple(args.repeated),
    )
    load_time = dt.datetime.fromisoformat(args.load_time) if args.load_time else None
    if load_time is not None and load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    result = ingest(
        spark, args.store_root, spec, args.period, catchup=args.catchup, load_time=load_time, register=args.register,
        max_files_per_load=args.max_files_per_load,
    )
    out = dataclasses.asdict(result)
    out.pop("files")
    print(json.dumps(out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
