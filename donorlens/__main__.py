"""Command line: run a job or print a report.

    python -m donorlens job dashboard /data/exports --out /data/results/dashboard
    python -m donorlens job churn /data/exports --as-of "2027-01-01 00:00:00"
    python -m donorlens job at-risk /data/exports --start 2026-07-01 --min-proba 0.7 --pred 1
    python -m donorlens ingest /data/csv-exports /data/tables
    python -m donorlens report monthly_summary /data/exports
"""

from __future__ import annotations

import argparse
import inspect

from donorlens.functions.columns import DEFAULT_AS_OF
from donorlens.plans import (
    campaign_reports,
    churn_reports,
    donor_reports,
    feedback_reports,
    ingest,
    jobs,
    quality_reports,
    request_reports,
    trend_reports,
)
from donorlens.session import local_session

JOBS = {
    "dashboard": jobs.bi_dashboard_refresh,
    "churn": jobs.churn_scoring_job,
    "campaigns": jobs.campaign_analysis_job,
    "volunteers": jobs.volunteer_analysis_job,
    "retention": jobs.retention_cohort_job,
    "quality": jobs.payment_quality_job,
    "at-risk": jobs.at_risk_export,
    "churn-page": jobs.churn_page_job,
    "fulfilment": jobs.request_fulfilment_job,
    "csv-export": jobs.result_csv_export,
}
REPORT_MODULES = [
    donor_reports, trend_reports, request_reports, campaign_reports, feedback_reports, churn_reports, quality_reports,
]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def _call(fn, spark, data_dir: str, as_of: str | None, out: str | None, **filters):
    params = inspect.signature(fn).parameters
    kwargs = {name: value for name, value in filters.items() if value is not None}
    if unknown := kwargs.keys() - params.keys():
        raise SystemExit(f"{fn.__name__} has no filter {sorted(unknown)}")
    if as_of and "as_of" in params:
        kwargs["as_of"] = as_of
    if out and "out_dir" in params:
        kwargs["out_dir"] = out
    return fn(spark, data_dir, **kwargs)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen report, job or ingest."""
    parser = argparse.ArgumentParser(prog="donorlens")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a job that writes its outputs")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("data_dir")
    job.add_argument("--out")
    job.add_argument("--as-of", default=DEFAULT_AS_OF)
    job.add_argument("--start", help="first day of the last gift (at-risk, churn-page)")
    job.add_argument("--end", help="last day of the last gift")
    job.add_argument("--min-proba", type=float, help="smallest churn probability")
    job.add_argument("--min-amount", type=float, help="smallest predicted next gift")
    job.add_argument("--pred", type=int, choices=(0, 1), help="predicted churn class")
    rep = sub.add_parser("report", help="print a report")
    rep.add_argument("name")
    rep.add_argument("data_dir")
    rep.add_argument("--as-of", default=DEFAULT_AS_OF)
    rep.add_argument("--rows", type=int, default=50)
    ing = sub.add_parser("ingest", help="CSV exports to typed Parquet tables")
    ing.add_argument("csv_dir")
    ing.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = _active() or local_session()
    if args.command == "job":
        result = _call(JOBS[args.name], spark, args.data_dir, args.as_of, args.out, start=args.start, end=args.end, min_proba=args.min_proba, min_amount=args.min_amount, pred=args.pred)
        result.show(20, truncate=False)
    elif args.command == "report":
        _call(_report(args.name), spark, args.data_dir, args.as_of, None).show(args.rows, truncate=False)
    else:
        ingest.ingest_exports(spark, args.csv_dir, args.out_dir).show(truncate=False)


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


if __name__ == "__main__":
    main()
