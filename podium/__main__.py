"""Run one job over a folder of landed tables and write its answer.

    spark-submit --py-files podium.zip podium/__main__.py medal_table /data/landed /data/out
    python -m podium medal_table /data/landed /data/out --format json

The session comes from `build_session`, so cluster settings given to
spark-submit are kept. Jobs that keep tables of their own write them below
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from podium import jobs
from podium.session import build_session


def available_jobs() -> dict:
    """Every public job of `podium.jobs`: functions taking (spark, folder) and perhaps options."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="podium", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry), metavar="job",
                        help="job name, one of: " + ", ".join(sorted(registry)))
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("output", help="where to write the answer (replaced if present)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--state", help="folder where a stream keeps its tables and progress; a later run resumes there")
    parser.add_argument("--questions", type=int, nargs="+", help="questions that a report answers")
    args = parser.parse_args(argv)
    options = {k: v for k, v in (("state", args.state), ("questions", args.questions)) if v is not None}
    unknown = options.keys() - inspect.signature(registry[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = build_session(app_name=f"podium-{args.job}")
    answer = registry[args.job](spark, args.folder, **options)
    writer = answer.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
