"""Run a named job: ``python -m streamgraph <job> <data_dir> <output>``.

Also works under ``spark-submit``. The job's result is written as Parquet to
``<output>`` (a new folder; the run fails if it exists), or printed with
``--show``. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamgraph.plans import graph_jobs, keyed_jobs, text_jobs, topic_jobs

_MODULES = (text_jobs, topic_jobs, keyed_jobs, graph_jobs)


def job_names() -> dict:
    """Jobs that take ``(spark, data_dir)`` and return a DataFrame, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name.startswith("run_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                jobs[name] = fn
    return jobs


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streamgraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--show", type=int, metavar="N", help="print N rows instead of writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = job_names()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir or (args.output is None and args.show is None):
        parser.print_usage(sys.stderr)
        return 2
    if spark is None:
        from streamgraph.session import build_session

        spark = build_session(app_name=f"streamgraph-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
