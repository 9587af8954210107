"""Command line: run one job over a folder of tables and write or show its result.

    python -m chordstats JOB --data DIR [--out DIR] [--tables DIR] [--master local[8]] [--show N]

``DIR`` holds the tables as ``<name>.parquet``.  With ``--out`` the result is written there as
parquet.  Jobs that publish tables of their own write them under ``--tables DIR``, or else under the
session's work folder; ``corpus_end_to_end`` resumes a stopped run when given its folder again.
"""

from __future__ import annotations

import argparse
import inspect

from chordstats.plans import catalog, chord_sets, codes, export, fragments, harmony, keys, notes, partials, passages, same_music, shapes, similar
from chordstats.session import build_session

MODULES = [catalog, chord_sets, codes, export, fragments, harmony, keys, notes, partials, passages, same_music, shapes, similar]


def jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and not name.endswith("_frame") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="chordstats", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as parquet (must not exist yet)")
    parser.add_argument("--tables", help="folder for the tables that the job itself publishes")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(args.master, args.partitions)
    job, options = table[args.job], {}
    if args.tables:
        if "out_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} publishes no tables of its own")
        options["out_dir"] = args.tables
    result = job(spark, args.data, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
