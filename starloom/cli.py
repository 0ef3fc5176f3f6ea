"""Command line for the three core jobs over raw text folders.

    python -m starloom.cli catalog-selection INPUT OUTPUT [--rejected PATH]
    python -m starloom.cli file-sums INPUT_DIR OUTPUT [--rejected PATH]
    python -m starloom.cli join-export FORCED OBJECT OUTPUT [--rejected PATH]

Each job writes its text output into a new folder, sets rejected lines aside and prints
its counts as one JSON line. The session comes from spark-submit (or a local one).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from starloom.plans import export, files, selection
from starloom.sources.tables import list_text_files, read_text_lines


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="job", required=True)
    sel = sub.add_parser("catalog-selection")
    sel.add_argument("input")
    sel.add_argument("output")
    sums = sub.add_parser("file-sums")
    sums.add_argument("input_dir")
    sums.add_argument("output")
    join = sub.add_parser("join-export")
    join.add_argument("forced")
    join.add_argument("objects")
    join.add_argument("output")
    for p in (sel, sums, join):
        p.add_argument("--rejected", default=None, help="folder for rejected lines (default: OUTPUT_rejected)")
        p.add_argument("--recursive", action="store_true")
    args = parser.parse_args(argv)
    rejected = args.rejected or f"{args.output.rstrip('/')}_rejected"
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    if args.job == "catalog-selection":
        report = selection.run_catalog_selection(read_text_lines(spark, args.input, args.recursive), args.output, rejected)
    elif args.job == "file-sums":
        lines = read_text_lines(spark, args.input_dir, args.recursive)
        listed = list_text_files(spark, args.input_dir, "source_table", args.recursive)
        report = files.run_file_sums(lines, listed, args.output, rejected)
    else:
        report = export.run_join_export(
            read_text_lines(spark, args.forced, args.recursive),
            read_text_lines(spark, args.objects, args.recursive),
            args.output,
            rejected,
        )
    out = {"job": args.job, **report.__dict__}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
