"""Command line: run one job over an extract folder.

    python -m bibliotheca list
    python -m bibliotheca run user_loan_summary /data/extract --show 20
    python -m bibliotheca run flatten_review_tags /data/extract --out /data/staging/reviews

    python -m bibliotheca run replicate_tables /data/extract --target /data/raw

``--out`` writes the result as Parquet (replacing the folder); otherwise the
first rows are shown. ``--target`` names the lasting table or layer that a
writing job changes; without it the job works on a new copy. Other parameters
keep their defaults; call the functions in ``bibliotheca.plans.extract_jobs``
to set them. The exit code is 1 if a load is refused, a table has drifted or an
audit finds violations.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bibliotheca.plans import extract_jobs
from bibliotheca.plans.review_ingest import IngestError
from bibliotheca.sources.replication import DriftError

#: Jobs whose result can say that the run failed, and the rows that say so.
FAILED_ROWS = {"constraint_audit_all": "true", "replicate_tables": "status != 'loaded'"}


def job_names() -> list[str]:
    return sorted(n for n, f in vars(extract_jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == extract_jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bibliotheca")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("extract_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--target", help="the lasting table or layer that a writing job changes")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(extract_jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    from bibliotheca.session import build_session

    job = getattr(extract_jobs, args.job)
    takes = inspect.signature(job).parameters
    if args.target and "target" not in takes:
        parser.error(f"{args.job} changes no table, so it takes no --target")
    options = {"target": args.target} if args.target else {}
    if "strict" in takes:
        options["strict"] = True
    spark = build_session(f"bibliotheca-{args.job}")
    try:
        df = job(spark, args.extract_dir, **options)
    except (DriftError, IngestError) as refused:
        print(refused, file=sys.stderr)
        return 1
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return int(args.job in FAILED_ROWS and not df.where(FAILED_ROWS[args.job]).isEmpty())


if __name__ == "__main__":
    sys.exit(main())
