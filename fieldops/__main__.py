"""Run one job from the command line and write its result as Parquet.

    python -m fieldops repair_worklist /data/warehouse --run-date 2024-01-15 --output /data/out/worklist
    python -m fieldops refresh_day /data/warehouse --run-date 2024-01-15 --store /data/snapshots

``--store`` makes the store jobs (refresh_day, refresh_all_days, annotate,
catch_up_snapshots) work on an existing snapshot store instead of a new one; ``--output`` writes the returned rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from fieldops import jobs
from fieldops.plans import annotations, catch_up, changes, export, refresh, reports
from fieldops.session import build_session
from fieldops.sources.store import SnapshotStore
from fieldops.sources.warehouse import load_sources, read_table

STORE_JOBS = ("refresh_day", "refresh_all_days", "annotate", "catch_up_snapshots")
#: Jobs that only read a store: with --store, they read that one instead of building their own.
READING_JOBS = {
    "read_current_day": lambda store, day: store.read_current_day(day),
    "read_past_day": lambda store, day: store.read_past_day(day),
    "export_json_records": lambda store, day: export.export_json_records(store.read_past_day(day)),
    "comment_history": lambda store, day: annotations.comment_history(store.comment_log()),
    "newest_first": lambda store, day: annotations.newest_first(store.comment_log()),
    "review_progress": lambda store, day: reports.review_progress(store.worklist()),
    "unreviewed_backlog": lambda store, day: reports.unreviewed_backlog(store.worklist(), day),
}


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fieldops", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for every source table")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=jobs.RUN_DATE)
    parser.add_argument("--first", type=dt.date.fromisoformat, default=jobs.SPAN_FIRST)
    parser.add_argument("--last", type=dt.date.fromisoformat, default=jobs.SPAN_LAST)
    parser.add_argument("--suffix", default=jobs.LOGIN_SUFFIX, help="login suffix after the account number")
    parser.add_argument("--store", help="existing snapshot store folder for the store jobs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    if args.store and args.job not in (*STORE_JOBS, *READING_JOBS):
        parser.error(f"{args.job} doesn't use a store")

    spark = build_session(args.master)
    if args.store and args.job in READING_JOBS:
        result = READING_JOBS[args.job](SnapshotStore(spark, args.store), args.run_date)
    elif args.store and args.job in STORE_JOBS:
        store = SnapshotStore(spark, args.store)
        sources = load_sources(spark, args.source_dir)
        if args.job == "refresh_day":
            refresh.refresh_day(sources, store, args.run_date, args.suffix)
            result = store.read_day(args.run_date)
        elif args.job == "refresh_all_days":
            refresh.refresh_all_days(sources, store, args.first, args.last, args.suffix)
            result = store.worklist()
        elif args.job == "catch_up_snapshots":
            feed = read_table(spark, args.source_dir, "order_changes")
            catch_up.catch_up_snapshots(store, changes.latest_order_state(feed))
            result = store.worklist()
        else:
            annotations.annotate(store, read_table(spark, args.source_dir, "annotations"))
            result = store.worklist()
    else:
        fn = getattr(jobs, args.job)
        params = inspect.signature(fn).parameters
        options = {"run_date": args.run_date, "today": args.run_date, "day": args.run_date,
                   "as_of": args.run_date, "first": args.first, "last": args.last, "suffix": args.suffix}
        result = fn(spark, args.source_dir, **{k: v for k, v in options.items() if k in params})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
